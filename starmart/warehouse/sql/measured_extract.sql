-- The extract as read, with unknown progress and flags counting 0.
SELECT * REPLACE (coalesce(subscription_progress, 0) AS subscription_progress,
                  coalesce(subscription_has_diploma, 0) AS subscription_has_diploma)
FROM typed_extract
