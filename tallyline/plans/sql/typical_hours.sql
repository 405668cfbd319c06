WITH c AS (
  SELECT * FROM sale_log
  WHERE amount > 0 AND NOT isnan(amount) AND provider_id IS NOT NULL AND client_id IS NOT NULL
), h AS (
  SELECT provider_id, hour(event_time AT TIME ZONE 'UTC') AS hour_of_day,
         dayofweek(event_time AT TIME ZONE 'UTC') AS dow,
         SUM(amount) / COUNT(*) AS avg_amount, COUNT(*) AS txn_count
  FROM c GROUP BY 1, 2, 3
)
SELECT provider_id, CAST(hour_of_day AS INTEGER) AS hour_of_day, AVG(avg_amount) AS avg_amount,
       AVG(txn_count) AS avg_count
FROM h GROUP BY 1, 2
