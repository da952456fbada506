SELECT student_id, session_id, min(received_at) >= '2025-01-01' AS added
FROM matched_attendance
GROUP BY student_id, session_id
