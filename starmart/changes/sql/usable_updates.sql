-- Each update without a fault, once, as read.
SELECT DISTINCT * EXCLUDE (row_no, written) REPLACE (coalesce(cancelled, false) AS cancelled)
FROM typed_records
WHERE update_id IS NOT NULL AND update_id NOT IN (SELECT update_id FROM update_faults)
