SELECT table_name, key_value, count(*) AS row_count
FROM (SELECT 'students', student_id FROM parsed_students
      UNION ALL SELECT 'sessions', session_id FROM parsed_sessions) t(table_name, key_value)
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
