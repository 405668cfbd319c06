-- The five buyers with the highest totals since 2025-09-30.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date >= DATE '2025-09-30')
SELECT p.buyer_id, b.first_name || ' ' || b.last_name AS full_name, SUM(p.amount) AS total_amount
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
GROUP BY p.buyer_id, b.first_name, b.last_name
ORDER BY total_amount DESC NULLS LAST, p.buyer_id
LIMIT 5
