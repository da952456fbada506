WITH starts AS (
    SELECT country, date_trunc('month', subscription_start_date)::DATE AS start_month, 1 AS started
    FROM typed_extract WHERE subscription_start_date IS NOT NULL
), calendar AS (
    SELECT country, unnest((SELECT generate_series(min(start_month), max(start_month),
                                                   INTERVAL 1 MONTH) FROM starts))::DATE, 0
    FROM (SELECT DISTINCT country FROM starts)
)
SELECT *, (sum(subscriptions) OVER w)::BIGINT AS running_total,
       avg(subscriptions) OVER (w ROWS 2 PRECEDING) AS moving_mean,
       subscriptions / nullif(lag(subscriptions, 12) OVER w, 0) - 1 AS yearly_growth
FROM (SELECT country, start_month, sum(started)::BIGINT AS subscriptions
      FROM (SELECT * FROM starts UNION ALL SELECT * FROM calendar) GROUP BY ALL)
WINDOW w AS (PARTITION BY country ORDER BY start_month)
