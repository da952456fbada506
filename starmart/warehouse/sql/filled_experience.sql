SELECT row_no, professional_experience FROM clean_subscriptions
