SELECT DISTINCT update_id, column_name, problem, raw_value
FROM typed_records r,
     LATERAL (VALUES
         ('student', 'missing', student IS NULL),
         ('group_name', 'missing', group_name IS NULL),
         ('professional_experience', 'unreadable',
          professional_experience IS NULL AND written.professional_experience IS NOT NULL),
         ('subscription_progress', 'unreadable',
          subscription_progress IS NULL AND written.subscription_progress IS NOT NULL),
         ('subscription_has_diploma', 'unreadable',
          subscription_has_diploma IS NULL AND written.subscription_has_diploma IS NOT NULL)
     ) checks(column_name, problem, failed),
     (SELECT update_id AS raw_id, raw_name, raw_value
      FROM subscription_updates UNPIVOT INCLUDE NULLS (raw_value FOR raw_name IN (
          student, group_name, professional_experience, subscription_progress,
          subscription_has_diploma)))
WHERE failed AND raw_id = update_id AND raw_name = column_name
