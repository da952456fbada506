SELECT row_no, subscription_start_date, year(subscription_start_date)::INT AS year,
       month(subscription_start_date)::INT AS month, day(subscription_start_date)::INT AS day
FROM typed_extract
