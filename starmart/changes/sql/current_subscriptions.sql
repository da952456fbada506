SELECT student, group_name, track_name, country,
       subscription_start_date, subscription_end_date, diploma_date,
       coalesce(subscription_progress, 0) AS subscription_progress,
       coalesce(subscription_has_diploma, 0) AS subscription_has_diploma, update_id
FROM (SELECT * FROM newest_updates WHERE NOT cancelled
      UNION ALL BY NAME
      SELECT * FROM extract_states ANTI JOIN newest_updates USING (student, group_name))
