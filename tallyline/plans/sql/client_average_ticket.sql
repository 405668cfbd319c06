-- Per buyer over the 12 months to 2026-03-31: names and mean purchase.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases
  WHERE purchase_date >= DATE '2025-03-31' AND amount IS NOT NULL
)
SELECT p.buyer_id, b.first_name, b.last_name,
       CAST(SUM(p.amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
GROUP BY p.buyer_id, b.first_name, b.last_name
