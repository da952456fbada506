SELECT row_no, student,
       coalesce(student_gender, (SELECT gender_mode FROM fill_statistics)) AS student_gender,
       coalesce(student_birth_date, (SELECT birth_date_median FROM fill_statistics))
           AS student_birth_date,
       coalesce(professional_experience, (SELECT experience_median FROM fill_statistics))
           AS professional_experience,
       coalesce(industry, (SELECT industry_mode FROM fill_statistics)) AS industry,
       group_name, session_name, track_name, hackerspace, country, product_schedule,
       instructor_full_name, instructor_email, instructor_diploma,
       coalesce(subscription_start_date, (SELECT start_date_median FROM fill_statistics))
           AS subscription_start_date,
       coalesce(subscription_end_date, (SELECT end_date_median FROM fill_statistics))
           AS subscription_end_date,
       coalesce(diploma_date, (SELECT diploma_date_median FROM fill_statistics)) AS diploma_date,
       subscription_progress, subscription_has_diploma
FROM measured_extract
