-- The daily client report split by owning provider, stamped with run date 2026-03-31.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date >= DATE '2026-03-30'
)
SELECT o.provider_id, p.product, p.buyer_id, p.purchase_date, b.first_name, b.last_name,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(p.amount) AS total_amount,
       DATE '2026-03-31' AS run_date
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
       JOIN product_owners o ON p.product = o.product_id
GROUP BY o.provider_id, p.product, p.buyer_id, p.purchase_date, b.first_name, b.last_name
