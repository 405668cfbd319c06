-- Every buying buyer since 2025-03-31 with total and competition rank.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date >= DATE '2025-03-31'),
t AS (
  SELECT p.buyer_id, b.first_name || ' ' || b.last_name AS full_name, SUM(p.amount) AS total_amount
  FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
  GROUP BY p.buyer_id, b.first_name, b.last_name
)
SELECT buyer_id, full_name, total_amount,
       CAST(RANK() OVER (ORDER BY total_amount DESC NULLS LAST) AS INTEGER) AS sales_rank
FROM t
