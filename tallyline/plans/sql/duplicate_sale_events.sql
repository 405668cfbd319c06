WITH v AS (
  SELECT transaction_id, provider_id, product_id, amount, client_id, event_time, COUNT(*) AS n
  FROM sale_log WHERE transaction_id IS NOT NULL
  GROUP BY ALL
)
SELECT transaction_id, CAST(SUM(n) AS BIGINT) AS copies, CAST(COUNT(*) AS BIGINT) AS distinct_versions,
       COUNT(*) > 1 AS is_correction
FROM v GROUP BY transaction_id HAVING SUM(n) > 1
