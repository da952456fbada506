SELECT session_id, session_date
FROM students_named JOIN parsed_attendance USING (student_id) JOIN parsed_sessions USING (session_id)
