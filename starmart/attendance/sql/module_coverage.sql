SELECT module_name, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (student_id IS NULL) AS empty_sessions,
       count(DISTINCT session_id) FILTER (staff = 0) AS unstaffed_sessions,
       count(DISTINCT student_id) AS unique_students,
       count(DISTINCT student_id)
           / (SELECT nullif(count(DISTINCT student_id), 0) FROM parsed_students) AS student_share
FROM (SELECT DISTINCT session_id, module_name,
             count(instructor) OVER (PARTITION BY session_id) AS staff
      FROM parsed_sessions)
LEFT JOIN attended_pairs USING (session_id)
WHERE module_name IS NOT NULL
GROUP BY module_name
