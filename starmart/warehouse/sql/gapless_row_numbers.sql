SELECT row_number() OVER (ORDER BY row_no) AS position, row_no FROM raw_subscriptions
