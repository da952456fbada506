SELECT *
FROM parsed_attendance
SEMI JOIN parsed_students USING (student_id)
SEMI JOIN parsed_sessions USING (session_id)
