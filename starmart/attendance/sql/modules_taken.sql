-- The distinct pairs of a listed student and a module.
SELECT DISTINCT student_id, module_name
FROM attended_pairs JOIN parsed_sessions USING (session_id)
WHERE module_name IS NOT NULL
