WITH c AS (
  SELECT * FROM sale_log
  WHERE amount > 0 AND NOT isnan(amount) AND provider_id IS NOT NULL AND client_id IS NOT NULL
)
SELECT provider_id, product_id,
       CAST(year(event_time AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(event_time AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount,
       SUM(amount) / COUNT(*) AS avg_amount, CAST(COUNT(DISTINCT client_id) AS BIGINT) AS unique_clients
FROM c GROUP BY 1, 2, 3, 4
