SELECT * FROM sale_log
WHERE (event_time AT TIME ZONE 'UTC') >= TIMESTAMP '2026-03-16'
  AND (event_time AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-17'
