SELECT (floor((strftime(subscription_start_date, '%Y%m%d')::INT
               - strftime(student_birth_date, '%Y%m%d')::INT) / 50000) * 5)::INT AS age_from,
       (floor(professional_experience / 5) * 5)::BIGINT AS experience_from,
       count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM measured_extract
GROUP BY ALL
