SELECT row_number() OVER (ORDER BY row_no) AS subscription_id,
       dense_rank() OVER (ORDER BY offering_seen) AS course_offering_id,
       dense_rank() OVER (ORDER BY profile_seen) AS student_id,
       start_time_id, end_time_id, diploma_time_id, subscription_progress, subscription_has_diploma
FROM (SELECT *,
             min(row_no) OVER (PARTITION BY group_name, session_name, track_name, hackerspace,
                 country, product_schedule, instructor_full_name, instructor_email,
                 instructor_diploma) AS offering_seen,
             min(row_no) OVER (PARTITION BY student, student_gender, student_birth_date,
                 professional_experience, industry) AS profile_seen
      FROM clean_subscriptions)
JOIN time_keys USING (row_no)
