SELECT grouping(country, industry, has_diploma, start_year)::INT AS rolled_up,
       country, industry, has_diploma, start_year,
       count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate, count(DISTINCT student) AS unique_students
FROM (SELECT *, subscription_has_diploma AS has_diploma,
             year(subscription_start_date)::INT AS start_year
      FROM clean_subscriptions)
GROUP BY CUBE (country, industry, has_diploma, start_year)
HAVING count(*) > 0
