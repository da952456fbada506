SELECT *, CASE WHEN depth > 0 THEN subscriptions / sum(subscriptions) OVER (
           PARTITION BY depth, [country, hackerspace, track_name][1:depth - 1]) END AS share_of_parent
FROM (SELECT (4 - bit_count(grouping(country, hackerspace, track_name, group_name)))::INT AS depth,
             country, hackerspace, track_name, group_name,
             count(*) AS subscriptions, avg(subscription_progress) AS mean_progress,
             avg(subscription_has_diploma) AS diploma_rate
      FROM measured_extract
      GROUP BY ROLLUP (country, hackerspace, track_name, group_name)
      HAVING count(*) > 0)
