SELECT student_name, count(*) AS session_count
FROM parsed_students JOIN parsed_attendance USING (student_id)
GROUP BY student_name
QUALIFY row_number() OVER (ORDER BY count(*) DESC, student_name NULLS FIRST) <= 3
