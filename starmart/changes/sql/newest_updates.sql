-- Each subscription's deciding update, cancelled or not.
SELECT *, count(*) OVER (PARTITION BY student, group_name) AS update_count
FROM usable_updates
QUALIFY row_number() OVER (PARTITION BY student, group_name
                           ORDER BY changed_at DESC, update_id DESC) = 1
