SELECT country, active_day, count(*) AS active_subscriptions,
       count(DISTINCT student) AS active_students
FROM (SELECT country, student,
             unnest(generate_series(subscription_start_date::DATE, subscription_end_date::DATE,
                                    INTERVAL 1 DAY))::DATE AS active_day
      FROM typed_extract)
GROUP BY ALL
