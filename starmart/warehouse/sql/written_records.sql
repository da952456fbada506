-- The extract's rows and the updates, with missing values as null and all other text as written.
SELECT row_no, update_id, changed_at, cancelled,
       CASE WHEN COLUMNS(* EXCLUDE (row_no, update_id, changed_at, received_at, cancelled)) NOT IN (
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
           '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
       THEN COLUMNS(* EXCLUDE (row_no, update_id, changed_at, received_at, cancelled)) END
FROM (SELECT * FROM raw_subscriptions UNION ALL BY NAME SELECT * FROM subscription_updates)
