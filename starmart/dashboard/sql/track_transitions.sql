WITH courses AS (
    SELECT * FROM typed_extract
    WHERE student IS NOT NULL AND group_name IS NOT NULL AND track_name IS NOT NULL
      AND subscription_start_date IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY student, group_name)
), moves AS (
    SELECT track_name AS from_track, lead(track_name) OVER w AS to_track,
           lead(subscription_start_date::DATE) OVER w - subscription_start_date::DATE AS gap
    FROM courses
    WINDOW w AS (PARTITION BY student ORDER BY subscription_start_date, row_no)
)
SELECT from_track, to_track, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_track) AS share, avg(gap) AS mean_gap_days
FROM moves
WHERE to_track IS NOT NULL
GROUP BY from_track, to_track
