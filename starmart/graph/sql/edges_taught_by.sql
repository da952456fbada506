SELECT DISTINCT 'TAUGHT_BY' AS edge_type, session_id::VARCHAR AS src, instructor AS dst
FROM parsed_sessions
WHERE session_id IS NOT NULL AND instructor IS NOT NULL
