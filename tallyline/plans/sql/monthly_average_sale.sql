-- Mean single purchase per calendar month, in month order.
WITH p AS (SELECT DISTINCT ON (purchase_id) * FROM purchases WHERE amount IS NOT NULL)
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(SUM(amount) AS DOUBLE) / COUNT(*) AS avg_amount
FROM p GROUP BY 1 ORDER BY 1
