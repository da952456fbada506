SELECT update_id, l.student_id, coalesce(subscription_progress, 0) AS subscription_progress,
       count(DISTINCT session_id) AS recent_sessions, max(checked_in_at) AS last_check_in
FROM usable_updates
JOIN name_links l USING (student)
LEFT JOIN check_ins c ON c.student_id = l.student_id
                     AND checked_in_at BETWEEN changed_at - INTERVAL 14 DAYS AND changed_at
WHERE NOT cancelled
GROUP BY ALL
