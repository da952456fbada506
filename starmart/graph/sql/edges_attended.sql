SELECT 'ATTENDED' AS edge_type, student_id::VARCHAR AS src, session_id::VARCHAR AS dst
FROM attended_pairs
