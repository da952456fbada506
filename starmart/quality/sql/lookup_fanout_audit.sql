SELECT lookup, key_name, key_email,
       count(*) FILTER (in_dimension) AS dimension_rows,
       count(*) FILTER (NOT in_dimension) AS extract_rows
FROM (SELECT 'instructor', instructor_full_name, instructor_email, true FROM dim_instructor
      UNION ALL SELECT 'instructor', instructor_full_name, instructor_email, false FROM typed_extract
      UNION ALL SELECT 'offering', group_name, NULL, true FROM dim_course_offering
      UNION ALL SELECT 'offering', group_name, NULL, false FROM typed_extract
      UNION ALL SELECT 'student', student, NULL, true FROM dim_student
      UNION ALL SELECT 'student', student, NULL, false FROM typed_extract
     ) t(lookup, key_name, key_email, in_dimension)
GROUP BY ALL
HAVING dimension_rows >= 2
