SELECT median(professional_experience) AS experience_median,
       (SELECT student_gender FROM typed_extract WHERE student_gender IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS gender_mode,
       (SELECT industry FROM typed_extract WHERE industry IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS industry_mode,
       median(student_birth_date) AS birth_date_median,
       median(subscription_start_date) AS start_date_median,
       median(subscription_end_date) AS end_date_median,
       median(diploma_date) AS diploma_date_median
FROM typed_extract
