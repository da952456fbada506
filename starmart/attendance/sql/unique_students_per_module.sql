SELECT module_name, count(DISTINCT student_id) AS unique_students
FROM parsed_sessions JOIN parsed_attendance USING (session_id)
GROUP BY ALL
