SELECT checked_in_at::DATE AS check_in_day, module_name, count(*) AS check_ins,
       count(DISTINCT student_id) AS unique_students
FROM check_ins JOIN (SELECT DISTINCT session_id, module_name FROM parsed_sessions) USING (session_id)
GROUP BY ALL
