SELECT student_id, instructor, count(DISTINCT session_id) AS sessions_together,
       count(*) OVER (PARTITION BY student_id) AS instructors_met,
       sessions_together / any_value(all_sessions) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY student_id) AS all_sessions FROM attended_pairs)
JOIN parsed_sessions USING (session_id)
WHERE instructor IS NOT NULL
GROUP BY student_id, instructor
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY sessions_together DESC, instructor) = 1
