SELECT *
FROM (SELECT unnest([subscription_start_date, subscription_end_date, diploma_date]) AS date,
             unnest([0, 1, 2]) AS column_no, row_no
      FROM typed_extract)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY date ORDER BY column_no, row_no) = 1
