SELECT row_no, COLUMNS('_date$') FROM clean_subscriptions
