SELECT row_no, instructor_id
FROM typed_extract r
JOIN dim_instructor i ON r.instructor_full_name IS NOT DISTINCT FROM i.instructor_full_name
                     AND r.instructor_email IS NOT DISTINCT FROM i.instructor_email
