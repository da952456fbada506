SELECT row_number() OVER (ORDER BY row_no) AS subscription_id,
       student, student_gender, student_birth_date, professional_experience, industry,
       group_name, session_name, track_name, hackerspace, country, product_schedule, i.*,
       subscription_start_date, year(subscription_start_date)::INT AS start_year,
       month(subscription_start_date)::INT AS start_month,
       day(subscription_start_date)::INT AS start_day,
       subscription_end_date, year(subscription_end_date)::INT AS end_year,
       month(subscription_end_date)::INT AS end_month, day(subscription_end_date)::INT AS end_day,
       diploma_date, year(diploma_date)::INT AS diploma_year,
       month(diploma_date)::INT AS diploma_month, day(diploma_date)::INT AS diploma_day,
       subscription_progress, subscription_has_diploma
FROM clean_subscriptions c
JOIN dim_instructor i ON c.instructor_full_name IS NOT DISTINCT FROM i.instructor_full_name
                     AND c.instructor_email IS NOT DISTINCT FROM i.instructor_email
                     AND c.instructor_diploma IS NOT DISTINCT FROM i.instructor_diploma
