SELECT filter_id, count(row_no) AS subscriptions, avg(subscription_progress) AS mean_progress,
       avg(subscription_has_diploma) AS diploma_rate
FROM dashboard_filters
LEFT JOIN clean_subscriptions
       ON (coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
      AND (coalesce(len(industries), 0) = 0 OR list_contains(industries, industry))
      AND (has_diploma IS NULL OR has_diploma = (subscription_has_diploma = 1))
      AND (date_range.first_day IS NULL OR subscription_start_date::DATE >= date_range.first_day)
      AND (date_range.last_day IS NULL OR subscription_start_date::DATE <= date_range.last_day)
GROUP BY ALL
