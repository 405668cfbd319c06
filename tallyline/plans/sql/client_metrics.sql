-- Count and total of buyer 10001's purchases.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE buyer_id = 10001)
SELECT buyer_id, CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount
FROM p GROUP BY buyer_id
