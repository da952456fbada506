SELECT student, group_name, update_id, changed_at,
       coalesce(subscription_progress, 0) AS subscription_progress,
       coalesce(subscription_has_diploma, 0) AS subscription_has_diploma, update_count
FROM newest_updates
WHERE NOT cancelled
