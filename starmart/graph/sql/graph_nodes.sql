SELECT *
FROM (SELECT 'Student', student_id::VARCHAR FROM parsed_students
      UNION SELECT 'Session', session_id::VARCHAR FROM parsed_sessions
      UNION SELECT 'Instructor', instructor FROM parsed_sessions
      UNION SELECT 'Module', module_name FROM parsed_sessions) t(node_label, node_id)
WHERE node_id IS NOT NULL
