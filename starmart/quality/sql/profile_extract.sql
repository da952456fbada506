WITH texts AS (
    SELECT *
    FROM (SELECT [count(COLUMNS(* EXCLUDE (row_no, update_id, changed_at, cancelled))),
                  count(DISTINCT COLUMNS(* EXCLUDE (row_no, update_id, changed_at, cancelled))),
                  max(length(COLUMNS(* EXCLUDE (row_no, update_id, changed_at, cancelled))))]
          FROM written_records WHERE row_no IS NOT NULL)
    UNPIVOT (figures FOR column_name IN (COLUMNS(*)))
), readable AS (
    SELECT * FROM (SELECT count(COLUMNS(*)) FROM typed_extract)
    UNPIVOT (good_rows FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, (SELECT count(*) FROM raw_subscriptions) - figures[1] AS missing_rows,
       figures[1] - good_rows AS unreadable_rows, good_rows,
       figures[2] AS distinct_values, figures[3]::INT AS max_length
FROM texts JOIN readable USING (column_name)
