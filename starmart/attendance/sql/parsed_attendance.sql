SELECT CASE WHEN regexp_full_match(COLUMNS('_id$'), '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
            THEN try_cast(regexp_extract(COLUMNS('_id$'), '[+-]?\d+') AS BIGINT) END,
       checked_in_at, received_at
FROM attendance
