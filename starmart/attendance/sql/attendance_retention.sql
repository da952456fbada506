WITH visits AS (
    SELECT student_id, checked_in_at::DATE AS visited,
           date_trunc('week', min(visited) OVER (PARTITION BY student_id))::DATE AS cohort_week
    FROM check_ins
)
SELECT *, active_students / cohort_size AS retention
FROM (SELECT cohort_week, ((visited - cohort_week) // 7)::INT AS weeks_since,
             count(DISTINCT student_id) AS active_students
      FROM visits GROUP BY ALL)
JOIN (SELECT cohort_week, count(DISTINCT student_id) AS cohort_size FROM visits GROUP BY ALL)
     USING (cohort_week)
