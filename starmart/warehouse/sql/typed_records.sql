-- The extract's rows and the updates as read. `written` holds the text behind the values.
SELECT w.* EXCLUDE (professional_experience, subscription_progress, subscription_has_diploma,
                    student_birth_date, subscription_start_date, subscription_end_date, diploma_date),
       CASE WHEN regexp_full_match(professional_experience, '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
            THEN regexp_extract(professional_experience, '[-+.\d]+')::DOUBLE
       END AS professional_experience,
       CASE WHEN regexp_full_match(rtrim(subscription_progress, '%'), '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
            THEN regexp_extract(subscription_progress, '[-+.\d]+')::DOUBLE / 100
       END AS subscription_progress,
       CASE WHEN lower(subscription_has_diploma) IN ('true', '1') THEN 1
            WHEN lower(subscription_has_diploma) IN ('false', '0') THEN 0
       END AS subscription_has_diploma,
       CASE WHEN regexp_full_match(COLUMNS('_date$'),
                '(19|20)\d\d-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/(19|20)\d\d')
            THEN try_strptime(COLUMNS('_date$'),
                ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y'])
       END,
       w AS written
FROM written_records w
