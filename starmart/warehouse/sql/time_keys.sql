SELECT row_no, s.time_id AS start_time_id, e.time_id AS end_time_id, d.time_id AS diploma_time_id
FROM clean_subscriptions
LEFT JOIN dim_time s ON s.date = subscription_start_date
LEFT JOIN dim_time e ON e.date = subscription_end_date
LEFT JOIN dim_time d ON d.date = diploma_date
