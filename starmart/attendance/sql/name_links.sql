-- The names that belong to exactly one id.
SELECT student_name AS student, min(student_id) AS student_id
FROM parsed_students s
WHERE student_name IS NOT NULL
GROUP BY student_name
HAVING count(DISTINCT s.student_id) = 1
