SELECT track_name, date_trunc('month', moment)::DATE AS calendar_month,
       count(*) FILTER (kind = 'start') AS starts, count(*) FILTER (kind = 'end') AS ends,
       count(*) FILTER (kind = 'diploma') AS diplomas
FROM (SELECT track_name, 'start', subscription_start_date FROM typed_extract
      UNION ALL SELECT track_name, 'end', subscription_end_date FROM typed_extract
      UNION ALL SELECT track_name, 'diploma', diploma_date FROM typed_extract
                WHERE subscription_has_diploma = 1) t(track_name, kind, moment)
WHERE moment IS NOT NULL
GROUP BY ALL
