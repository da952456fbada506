SELECT DISTINCT 'BELONGS_TO' AS edge_type, session_id::VARCHAR AS src, module_name AS dst
FROM parsed_sessions
WHERE session_id IS NOT NULL AND module_name IS NOT NULL
