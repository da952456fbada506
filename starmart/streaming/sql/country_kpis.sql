SELECT country, count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM current_subscriptions
GROUP BY ALL
