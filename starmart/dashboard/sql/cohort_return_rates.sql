WITH starts AS (
    SELECT student, subscription_start_date AS started,
           date_trunc('month', min(started) OVER (PARTITION BY student))::DATE AS cohort_month
    FROM typed_extract WHERE student IS NOT NULL AND subscription_start_date IS NOT NULL
)
SELECT *, starting_students / cohort_size AS return_rate
FROM (SELECT cohort_month, date_diff('month', cohort_month, started::DATE)::INT AS months_since,
             count(DISTINCT student) AS starting_students
      FROM starts GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT student) AS cohort_size FROM starts GROUP BY ALL)
     USING (cohort_month)
