SELECT track_name, product_schedule, count(*) AS graduates, avg(duration) AS mean_days,
       quantile_cont(duration, 0.5) AS median_days, quantile_cont(duration, 0.9) AS p90_days
FROM (SELECT *, diploma_date::DATE - subscription_start_date::DATE AS duration FROM typed_extract)
WHERE subscription_has_diploma = 1 AND duration >= 0
GROUP BY ALL
