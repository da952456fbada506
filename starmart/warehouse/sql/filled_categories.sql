SELECT row_no, student_gender, industry FROM clean_subscriptions
