WITH c AS (
  SELECT * FROM sale_log
  WHERE amount > 0 AND NOT isnan(amount) AND provider_id IS NOT NULL AND client_id IS NOT NULL
), m AS (
  SELECT provider_id, product_id, year(event_time AT TIME ZONE 'UTC') AS year,
         month(event_time AT TIME ZONE 'UTC') AS month, COUNT(*) AS txn_count,
         SUM(amount) AS total_amount, SUM(amount) / COUNT(*) AS avg_amount,
         COUNT(DISTINCT client_id) AS unique_clients
  FROM c GROUP BY 1, 2, 3, 4
)
SELECT provider_id, CAST(SUM(txn_count) AS BIGINT) AS txn_count, SUM(total_amount) AS total_amount,
       AVG(avg_amount) AS mean_of_monthly_avgs, CAST(SUM(unique_clients) AS BIGINT) AS client_product_months
FROM m WHERE year = 2026 GROUP BY provider_id
