-- Exact-day provider exports for every day of March 2026.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases
  WHERE purchase_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
)
SELECT p.purchase_date AS run_date, o.provider_id, p.buyer_id, p.product,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(p.amount) AS total_amount
FROM p JOIN product_owners o ON p.product = o.product_id
GROUP BY p.purchase_date, o.provider_id, p.buyer_id, p.product
