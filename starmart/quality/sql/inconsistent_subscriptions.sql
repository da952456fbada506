SELECT row_no, rule_name
FROM measured_extract,
     LATERAL (VALUES
         ('end_before_start', subscription_end_date::DATE < subscription_start_date::DATE),
         ('diploma_before_start', diploma_date::DATE < subscription_start_date::DATE),
         ('progress_out_of_range', subscription_progress < 0 OR subscription_progress > 1),
         ('diploma_without_date', subscription_has_diploma = 1 AND diploma_date IS NULL),
         ('date_without_diploma', subscription_has_diploma = 0 AND diploma_date IS NOT NULL)
     ) rules(rule_name, broken)
WHERE broken
