SELECT column_name, key_value, count(*) AS row_count
FROM (SELECT 'student_id', student_id FROM parsed_attendance ANTI JOIN parsed_students USING (student_id)
      UNION ALL
      SELECT 'session_id', session_id FROM parsed_attendance ANTI JOIN parsed_sessions USING (session_id)
     ) t(column_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
