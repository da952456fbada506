SELECT *
FROM (SELECT * EXCLUDE (row_no) FROM raw_subscriptions)
     t(Student, StudentGender, StudentBirthDate, professionalExperience, Industry, GroupName,
       SessionName, TrackName, Hackerspace, Country, ProductSchedule, InstructorFullName,
       InstructorEmail, instructor_diploma, SubscriptionStartDate, SubscriptionEndDate, DiplomaDate,
       SubscriptionProgress, SubscriptionHasDiploma)
