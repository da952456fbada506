SELECT student_id, session_id,
       min(checked_in_at) AS first_check_in, max(checked_in_at) AS last_check_in
FROM matched_attendance
GROUP BY ALL
