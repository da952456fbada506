SELECT date_trunc('month', subscription_start_date)::DATE AS start_month, count(*) AS subscriptions
FROM clean_subscriptions
GROUP BY ALL
