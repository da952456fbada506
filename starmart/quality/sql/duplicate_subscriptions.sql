SELECT student, group_name, sum(copies)::BIGINT AS row_count, count(*) AS versions,
       min(lowest) AS first_row_no, max(highest) AS last_row_no
FROM (SELECT * EXCLUDE (row_no), count(*) AS copies, min(row_no) AS lowest, max(row_no) AS highest
      FROM written_records
      WHERE row_no IS NOT NULL AND student IS NOT NULL AND group_name IS NOT NULL
      GROUP BY ALL)
GROUP BY student, group_name
HAVING row_count >= 2
