SELECT provider_id, client_id, SUM(amount) AS total_amount
FROM sale_log
WHERE (event_time AT TIME ZONE 'UTC') >= TIMESTAMP '2026-03-16'
  AND (event_time AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-17'
GROUP BY provider_id, client_id
ORDER BY provider_id ASC NULLS LAST, total_amount DESC NULLS LAST, client_id ASC NULLS LAST
