SELECT raw_student AS raw_student_id, raw_session AS raw_session_id, received_at,
       CASE WHEN student_id IS NULL THEN 'bad_student_id'
            WHEN session_id IS NULL THEN 'bad_session_id'
            WHEN NOT EXISTS (SELECT 1 FROM parsed_students s WHERE s.student_id = a.student_id)
            THEN 'unknown_student'
            WHEN NOT EXISTS (SELECT 1 FROM parsed_sessions s WHERE s.session_id = a.session_id)
            THEN 'unknown_session' END AS reason
FROM (SELECT student_id AS raw_student, session_id AS raw_session, received_at,
             CASE WHEN regexp_full_match(COLUMNS('_id$'), '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
                  THEN try_cast(regexp_extract(COLUMNS('_id$'), '[+-]?\d+') AS BIGINT) END
      FROM attendance) a
WHERE reason IS NOT NULL
