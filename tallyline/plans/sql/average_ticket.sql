-- Mean purchase and count over the 12 months to 2026-03-31.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases
  WHERE purchase_date >= DATE '2025-03-31' AND amount IS NOT NULL
)
SELECT CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(*), 0) AS avg_amount
FROM p
