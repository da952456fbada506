WITH summaries AS (
    SELECT 'dim_student' AS table_name, count(*) AS row_count,
           coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_student
    UNION ALL BY NAME
    SELECT 'dim_instructor' AS table_name, count(*) AS row_count,
           coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_instructor
    UNION ALL BY NAME
    SELECT 'dim_time' AS table_name, count(*) AS row_count,
           coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_time
    UNION ALL BY NAME
    SELECT 'dim_course_offering' AS table_name, count(*) AS row_count,
           coalesce(list(COLUMNS(*)::VARCHAR), []) FROM dim_course_offering
    UNION ALL BY NAME
    SELECT 'fact_subscription' AS table_name, count(*) AS row_count,
           coalesce(list(COLUMNS(*)::VARCHAR), []) FROM fact_subscription
)
SELECT table_name, column_name, row_count,
       list_count(cells) AS filled_count, list_unique(cells)::BIGINT AS distinct_count,
       CASE WHEN table_name NOT IN ('dim_time', 'fact_subscription')
             AND NOT regexp_matches(column_name, '_(id|date|experience)$')
            THEN length(coalesce(list_aggregate(cells, 'string_agg', ''), ''))
       END AS text_length
FROM summaries UNPIVOT (cells FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
