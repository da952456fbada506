SELECT * FROM raw_subscriptions
