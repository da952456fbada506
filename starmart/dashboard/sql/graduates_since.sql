SELECT row_no, country, industry, subscription_start_date,
       subscription_progress, subscription_has_diploma
FROM clean_subscriptions
WHERE subscription_has_diploma = 1 AND subscription_start_date >= '2022-01-01'
