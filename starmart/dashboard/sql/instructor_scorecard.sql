SELECT country, instructor_full_name,
       count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate,
       count(DISTINCT group_name) AS group_count, avg(track_rate) AS expected_rate,
       rank() OVER (PARTITION BY country
                    ORDER BY sum(subscription_has_diploma) / count(*) DESC) AS country_rank
FROM (SELECT *, avg(subscription_has_diploma) OVER (PARTITION BY track_name) AS track_rate
      FROM measured_extract)
WHERE instructor_full_name IS NOT NULL
GROUP BY country, instructor_full_name
