WITH categorized AS (
    SELECT unnest(['diploma', 'month', 'country', 'gender']) AS chart,
           unnest([subscription_has_diploma::VARCHAR, strftime(subscription_start_date, '%Y-%m'),
                   country, student_gender]) AS category,
           subscription_progress, subscription_has_diploma
    FROM flatten_star
)
SELECT chart, category, count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM categorized
GROUP BY ALL
UNION ALL
SELECT 'total', NULL, count(*), avg(subscription_progress), avg(subscription_has_diploma)
FROM flatten_star
