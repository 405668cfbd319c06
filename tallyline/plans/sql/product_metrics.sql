-- Count and total of PRODUCT_03 purchases.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE product = 'PRODUCT_03')
SELECT product, CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount
FROM p GROUP BY product
