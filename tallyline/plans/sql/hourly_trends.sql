WITH c AS (
  SELECT * FROM sale_log
  WHERE amount > 0 AND NOT isnan(amount) AND provider_id IS NOT NULL AND client_id IS NOT NULL
)
SELECT provider_id,
       CAST(hour(event_time AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(dayofweek(event_time AT TIME ZONE 'UTC') + 1 AS INTEGER) AS day_of_week,
       SUM(amount) / COUNT(*) AS avg_amount, CAST(COUNT(*) AS BIGINT) AS txn_count
FROM c GROUP BY 1, 2, 3
