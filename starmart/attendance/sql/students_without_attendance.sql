SELECT student_name, student_id
FROM parsed_students LEFT JOIN parsed_attendance USING (student_id)
WHERE session_id IS NULL
