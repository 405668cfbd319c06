-- For PRODUCT_03: per buyer id, full name, count and total.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE product = 'PRODUCT_03')
SELECT p.buyer_id, b.first_name || ' ' || b.last_name AS full_name,
       CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(p.amount) AS total_amount
FROM p JOIN buyers b ON p.buyer_id = b.buyer_id
GROUP BY p.buyer_id, b.first_name, b.last_name
