SELECT *,
  CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
  CAST(dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
  CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
  CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year
FROM sale_log
