-- The distinct pairs of a listed student and a listed session.
SELECT DISTINCT student_id, session_id FROM matched_attendance
