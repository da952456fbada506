SELECT CASE WHEN regexp_full_match(session_id, '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
            THEN try_cast(regexp_extract(session_id, '[+-]?\d+') AS BIGINT) END AS session_id,
       CASE WHEN regexp_full_match(session_date,
                '(19|20)\d\d-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d?/\d\d?/(19|20)\d\d')
            THEN try_strptime(session_date,
                ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y'])::DATE
       END AS session_date,
       instructor, module_name
FROM sessions
