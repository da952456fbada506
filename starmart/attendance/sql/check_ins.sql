-- The distinct check-ins with both ids and a time, listed or not.
SELECT DISTINCT student_id, session_id, checked_in_at
FROM readable_attendance
WHERE checked_in_at IS NOT NULL
