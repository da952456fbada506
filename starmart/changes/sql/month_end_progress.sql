WITH months AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at),
                                           INTERVAL 1 MONTH))) AS month_end
    FROM usable_updates
)
SELECT student, group_name, month_end, update_id,
       coalesce(subscription_progress, 0) AS subscription_progress,
       coalesce(subscription_has_diploma, 0) AS subscription_has_diploma
FROM usable_updates JOIN months ON changed_at::DATE <= month_end
QUALIFY row_number() OVER (PARTITION BY student, group_name, month_end
                           ORDER BY changed_at DESC, update_id DESC) = 1 AND NOT cancelled
