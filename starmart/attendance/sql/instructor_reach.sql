WITH taught AS (SELECT DISTINCT instructor, session_id FROM parsed_sessions)
SELECT instructor, count(DISTINCT session_id) AS session_count,
       (SELECT count(DISTINCT module_name) FROM taught own JOIN parsed_sessions USING (session_id)
        WHERE own.instructor = t.instructor) AS module_count,
       count(student_id) AS attendances, count(DISTINCT student_id) AS unique_students
FROM taught t LEFT JOIN attended_pairs USING (session_id)
WHERE instructor IS NOT NULL
GROUP BY instructor
