SELECT sessions_attended, count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM (SELECT row_no, subscription_progress, subscription_has_diploma,
             count(DISTINCT session_id) AS sessions_attended
      FROM measured_extract
      JOIN name_links l USING (student)
      LEFT JOIN check_ins c ON c.student_id = l.student_id AND checked_in_at::DATE
                BETWEEN subscription_start_date::DATE AND subscription_end_date::DATE
      WHERE subscription_start_date IS NOT NULL AND subscription_end_date IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
