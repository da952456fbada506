SELECT student_id, count(*) FILTER (NOT covered) AS uncovered, count(*) AS check_ins,
       min(checked_in_at) FILTER (NOT covered) AS first_uncovered_at,
       max(checked_in_at) FILTER (NOT covered) AS last_uncovered_at
FROM (SELECT *, EXISTS (SELECT 1 FROM typed_extract JOIN name_links l USING (student)
                        WHERE l.student_id = c.student_id AND checked_in_at::DATE
                              BETWEEN subscription_start_date::DATE AND subscription_end_date::DATE
                       ) AS covered
      FROM check_ins c
      WHERE checked_in_at < '2025-01-01' AND student_id IN (SELECT student_id FROM name_links))
GROUP BY student_id
HAVING uncovered > 0
