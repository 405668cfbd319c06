-- Each provider's page, put together from the year's totals, the typical hours and the day's best clients.
WITH years AS (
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
), hours AS (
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
), tops AS (
WITH t AS (
  SELECT provider_id, client_id, SUM(amount) AS total_amount
  FROM sale_log
  WHERE (event_time AT TIME ZONE 'UTC') >= TIMESTAMP '2026-03-16'
    AND (event_time AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-17'
  GROUP BY provider_id, client_id
)
SELECT provider_id, client_id, rn FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY provider_id
                               ORDER BY total_amount DESC NULLS LAST, client_id ASC NULLS LAST) AS rn
  FROM t
) WHERE rn <= 10
), busiest AS (
  SELECT provider_id, hour_of_day FROM hours WHERE hour_of_day IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY provider_id ORDER BY avg_count DESC, hour_of_day) = 1
), lists AS (
  SELECT provider_id, list(client_id ORDER BY rn) AS top_clients FROM tops GROUP BY provider_id
), ids AS (
  SELECT provider_id FROM years UNION SELECT provider_id FROM hours UNION SELECT provider_id FROM tops
)
SELECT i.provider_id, txn_count, total_amount, hour_of_day AS busiest_hour, top_clients
FROM ids i LEFT JOIN years y ON i.provider_id IS NOT DISTINCT FROM y.provider_id
     LEFT JOIN busiest b ON i.provider_id IS NOT DISTINCT FROM b.provider_id
     LEFT JOIN lists l ON i.provider_id IS NOT DISTINCT FROM l.provider_id
