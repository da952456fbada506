SELECT *, 1 - reached / nullif(lag(reached) OVER (PARTITION BY track_name ORDER BY stage), 0)
           AS drop_rate
FROM (SELECT track_name, stage,
             count(*) FILTER (CASE stage
                 WHEN 0 THEN true
                 WHEN 1 THEN subscription_progress > 0
                 WHEN 6 THEN subscription_progress >= 1 AND subscription_has_diploma = 1
                 ELSE subscription_progress >= (stage - 1) / 4 END) AS reached
      FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS stage FROM measured_extract)
      WHERE subscription_end_date < '2025-01-01'
      GROUP BY ALL)
