-- For 2026-03-30 exactly: count and total per buyer and product.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE purchase_date = DATE '2026-03-30')
SELECT buyer_id, product, CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount
FROM p GROUP BY buyer_id, product
