SELECT country, count(*) AS subscriptions, avg(subscription_progress) AS mean_progress
FROM measured_extract
GROUP BY ALL
