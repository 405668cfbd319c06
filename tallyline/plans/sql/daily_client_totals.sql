-- Since 2026-03-30, for the 14 owned products: count and total per buyer, product, day.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) * FROM purchases
  WHERE purchase_date >= DATE '2026-03-30'
    AND product IN (SELECT printf('PRODUCT_%02d', i) FROM range(1, 15) t(i))
)
SELECT buyer_id, product, purchase_date, CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS total_amount
FROM p GROUP BY buyer_id, product, purchase_date
