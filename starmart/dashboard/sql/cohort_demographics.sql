SELECT year(subscription_start_date)::INT AS start_year,
       month(subscription_start_date)::INT AS start_month,
       industry, count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM clean_subscriptions
GROUP BY ALL
