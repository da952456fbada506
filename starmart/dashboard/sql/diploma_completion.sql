SELECT subscription_has_diploma AS has_diploma, count(*) AS subscriptions,
       count(*) / sum(count(*)) OVER () AS share
FROM measured_extract
GROUP BY has_diploma
