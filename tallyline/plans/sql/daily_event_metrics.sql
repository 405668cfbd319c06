SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, provider_id, client_id,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount, AVG(amount) AS avg_amount
FROM sale_log
WHERE (event_time AT TIME ZONE 'UTC') >= TIMESTAMP '2026-03-16'
  AND (event_time AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-17'
GROUP BY 1, 2, 3
