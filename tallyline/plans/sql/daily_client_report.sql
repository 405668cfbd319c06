-- Since the day before 2026-03-31: per product, buyer and day, names, count and total.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date >= DATE '2026-03-30'
)
SELECT p.product, p.buyer_id, p.purchase_date, b.first_name, b.last_name,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(p.amount) AS total_amount
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
GROUP BY p.product, p.buyer_id, p.purchase_date, b.first_name, b.last_name
