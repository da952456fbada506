WITH reported AS (
    SELECT update_id, student,
           coalesce(student_gender, (SELECT gender_mode FROM fill_statistics)) AS gender,
           coalesce(student_birth_date, (SELECT birth_date_median FROM fill_statistics)) AS born,
           round(coalesce(professional_experience,
                          (SELECT experience_median FROM fill_statistics)))::INT AS experience,
           coalesce(industry, (SELECT industry_mode FROM fill_statistics)) AS sector
    FROM usable_updates
    WHERE NOT cancelled
)
SELECT *, false AS added FROM dim_student
UNION ALL
SELECT (SELECT count(*) FROM dim_student) + row_number() OVER (ORDER BY min(update_id)),
       student, gender, born, experience, sector, true
FROM reported r
WHERE NOT EXISTS (
    SELECT 1 FROM dim_student d
    WHERE d.student = r.student AND d.student_gender IS NOT DISTINCT FROM gender
      AND d.student_birth_date IS NOT DISTINCT FROM born
      AND d.professional_experience IS NOT DISTINCT FROM experience
      AND d.industry IS NOT DISTINCT FROM sector)
GROUP BY student, gender, born, experience, sector
