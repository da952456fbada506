SELECT student_id, min(checked_in_at) AS spell_start, max(checked_in_at) AS spell_end,
       count(*) AS check_ins
FROM (SELECT *, count(*) FILTER (checked_in_at > earlier + INTERVAL 336 HOURS)
                    OVER (PARTITION BY student_id ORDER BY checked_in_at) AS spell
      FROM (SELECT *, lag(checked_in_at) OVER (PARTITION BY student_id ORDER BY checked_in_at)
                          AS earlier
            FROM check_ins))
GROUP BY student_id, spell
