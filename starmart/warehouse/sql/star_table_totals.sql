SELECT table_name, row_count, max_key,
       coalesce(foreign_keys, 0)::BIGINT AS foreign_key_sum, coalesce(text, 0)::BIGINT AS text_length
FROM (SELECT 'dim_student', count(*), max(student_id), 0,
             sum(length(concat(student, student_gender, industry)))
      FROM dim_student
      UNION ALL
      SELECT 'dim_instructor', count(*), max(instructor_id), 0,
             sum(length(concat(instructor_full_name, instructor_email, instructor_diploma)))
      FROM dim_instructor
      UNION ALL
      SELECT 'dim_time', count(*), max(time_id), 0, 0 FROM dim_time
      UNION ALL
      SELECT 'dim_course_offering', count(*), max(course_offering_id), sum(instructor_id),
             sum(length(concat(group_name, session_name, track_name, hackerspace, country,
                               product_schedule)))
      FROM dim_course_offering
      UNION ALL
      SELECT 'fact_subscription', count(*), max(subscription_id),
             sum(list_sum([course_offering_id, student_id, start_time_id, end_time_id,
                           diploma_time_id])), 0
      FROM fact_subscription) t(table_name, row_count, max_key, foreign_keys, text)
