SELECT * EXCLUDE (row_no, instructor_full_name, instructor_email) FROM raw_subscriptions
