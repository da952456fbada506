-- The student dimension before experience is rounded.
SELECT row_number() OVER (ORDER BY min(row_no)) AS student_id,
       student, student_gender, student_birth_date, professional_experience, industry
FROM clean_subscriptions
GROUP BY student, student_gender, student_birth_date, professional_experience, industry
