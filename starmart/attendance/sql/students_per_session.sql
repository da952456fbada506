SELECT session_id, count(student_id) AS student_count
FROM parsed_sessions JOIN parsed_attendance USING (session_id)
GROUP BY ALL
