-- Clients of each cohort found again in each month up to the latest.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) o.provider_id, buyer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS m
  FROM purchases JOIN product_owners o ON product = o.product_id
), f AS (
  SELECT provider_id, buyer_id, min(m) AS cohort_month FROM p GROUP BY 1, 2
), c AS (
  SELECT provider_id, cohort_month, COUNT(*) AS cohort_clients FROM f GROUP BY 1, 2
), g AS (
  SELECT c.*, unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM p)) + 1)) AS months_since FROM c
), a AS (
  SELECT provider_id, cohort_month, date_diff('month', cohort_month, m) AS months_since,
         COUNT(DISTINCT buyer_id) AS active_clients, COUNT(*) AS txn_count
  FROM p JOIN f USING (provider_id, buyer_id) GROUP BY 1, 2, 3
)
SELECT provider_id, cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_clients,
       COALESCE(active_clients, 0) AS active_clients, COALESCE(txn_count, 0) AS txn_count,
       COALESCE(active_clients, 0) / cohort_clients AS retention
FROM g LEFT JOIN a USING (provider_id, cohort_month, months_since)
