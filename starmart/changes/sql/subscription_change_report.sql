WITH cells AS (
    SELECT student, group_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (row_no, update_id, changed_at, cancelled, update_count))::VARCHAR
          FROM (SELECT * FROM extract_states
                UNION ALL BY NAME SELECT * FROM newest_updates WHERE NOT cancelled))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (student, group_name))))
), differences AS (
    SELECT student, group_name, list(column_name ORDER BY column_name) AS changed_columns
    FROM (SELECT student, group_name, column_name FROM (SELECT DISTINCT * FROM cells)
          GROUP BY ALL HAVING count(*) = 2)
    GROUP BY ALL
)
SELECT student, group_name, update_id,
       CASE WHEN row_no IS NULL AND NOT cancelled THEN 'added'
            WHEN row_no IS NOT NULL AND cancelled THEN 'removed'
            WHEN differences.changed_columns IS NOT NULL THEN 'changed' END AS change_kind,
       coalesce(differences.changed_columns, []) AS changed_columns
FROM newest_updates
LEFT JOIN extract_states USING (student, group_name)
LEFT JOIN differences USING (student, group_name)
WHERE change_kind IS NOT NULL
