SELECT CASE WHEN regexp_full_match(student_id, '[ \t]*[+-]?\d+(\.\d+)?[ \t]*')
            THEN try_cast(regexp_extract(student_id, '[+-]?\d+') AS BIGINT) END AS student_id,
       student_name
FROM students
