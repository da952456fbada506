SELECT * FROM parsed_attendance WHERE student_id IS NOT NULL AND session_id IS NOT NULL
