SELECT group_name, session_name, track_name, hackerspace, country, product_schedule,
       min(row_no) AS row_no
FROM typed_extract
GROUP BY ALL
