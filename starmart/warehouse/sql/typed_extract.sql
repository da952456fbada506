-- The extract as read: missing and unreadable values are null.
SELECT * EXCLUDE (update_id, changed_at, cancelled) FROM typed_records WHERE row_no IS NOT NULL
