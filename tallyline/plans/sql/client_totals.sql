-- All-time total per buyer id with the full name.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases)
SELECT p.buyer_id, b.first_name || ' ' || b.last_name AS full_name, SUM(p.amount) AS total_amount
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
GROUP BY p.buyer_id, b.first_name, b.last_name
