SELECT instructor_id, * EXCLUDE (instructor_id)
FROM dim_course_offering JOIN dim_instructor USING (instructor_id)
