-- The extract's rows and then the adding updates are numbered as one sequence, by first appearance.
WITH all_rows AS (
    SELECT *, [0, row_no] AS turn FROM clean_subscriptions
    UNION ALL BY NAME
    SELECT * REPLACE (
               coalesce(student_gender, gender_mode) AS student_gender,
               coalesce(industry, industry_mode) AS industry,
               coalesce(professional_experience, experience_median) AS professional_experience,
               coalesce(student_birth_date, birth_date_median) AS student_birth_date,
               coalesce(subscription_start_date, start_date_median) AS subscription_start_date,
               coalesce(subscription_end_date, end_date_median) AS subscription_end_date,
               coalesce(diploma_date, diploma_date_median) AS diploma_date,
               coalesce(subscription_progress, 0) AS subscription_progress,
               coalesce(subscription_has_diploma, 0) AS subscription_has_diploma),
           [1, update_id] AS turn
    FROM newest_updates JOIN fill_statistics ON true
    WHERE NOT cancelled
), all_times AS (
    SELECT date, row_number() OVER (ORDER BY min([turn[1], column_no, turn[2]])) AS time_id
    FROM (SELECT turn, unnest([0, 1, 2]) AS column_no,
                 unnest([subscription_start_date, subscription_end_date, diploma_date]) AS date
          FROM all_rows)
    WHERE date IS NOT NULL
    GROUP BY date
), first_turns AS (
    SELECT *,
           min(turn) OVER (PARTITION BY instructor_full_name, instructor_email, instructor_diploma)
               AS instructor_seen,
           min(turn) OVER (PARTITION BY group_name, session_name, track_name, hackerspace, country,
               product_schedule, instructor_full_name, instructor_email, instructor_diploma) AS offering_seen,
           CASE WHEN update_id IS NULL
                THEN min(turn) OVER (PARTITION BY student, student_gender, student_birth_date,
                    professional_experience, industry)
                ELSE min(turn) OVER (PARTITION BY student, student_gender, student_birth_date,
                    round(professional_experience), industry)
           END AS profile_seen
    FROM all_rows
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY turn) AS subscription_id,
           dense_rank() OVER (ORDER BY offering_seen) AS course_offering_id,
           dense_rank() OVER (ORDER BY profile_seen) AS student_id,
           dense_rank() OVER (ORDER BY instructor_seen) AS instructor_id
    FROM first_turns
)
SELECT subscription_id, course_offering_id, student_id,
       s.time_id AS start_time_id, e.time_id AS end_time_id, d.time_id AS diploma_time_id,
       subscription_progress, subscription_has_diploma, instructor_id, update_id
FROM numbered n
LEFT JOIN all_times s ON s.date = subscription_start_date
LEFT JOIN all_times e ON e.date = subscription_end_date
LEFT JOIN all_times d ON d.date = diploma_date
WHERE update_id IS NOT NULL
   OR NOT EXISTS (SELECT 1 FROM newest_updates u WHERE u.student = n.student AND u.group_name = n.group_name)
