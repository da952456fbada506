SELECT p.* EXCLUDE (student_id), o.* EXCLUDE (course_offering_id),
       s.date AS subscription_start_date, s.year AS start_year, s.month AS start_month,
       s.day AS start_day,
       e.date AS subscription_end_date, e.year AS end_year, e.month AS end_month, e.day AS end_day,
       d.date AS diploma_date, d.year AS diploma_year, d.month AS diploma_month,
       d.day AS diploma_day,
       subscription_progress, subscription_has_diploma
FROM fact_subscription f
JOIN student_profiles p ON p.student_id = f.student_id
JOIN dim_course_offering o ON o.course_offering_id = f.course_offering_id
LEFT JOIN dim_time s ON s.time_id = start_time_id
LEFT JOIN dim_time e ON e.time_id = end_time_id
LEFT JOIN dim_time d ON d.time_id = diploma_time_id
