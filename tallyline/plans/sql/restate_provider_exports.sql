-- Export rows of all days with products as stored and as meant.
WITH p AS (
  SELECT DISTINCT ON (purchase_id) *, product IN (SELECT product_id FROM product_owners) AS owned,
    (SELECT min(product_id) FROM product_owners o WHERE lower(trim(o.product_id, ' ')) = lower(trim(product, ' '))) AS meant
  FROM purchases
), r AS (
  SELECT CASE WHEN owned THEN product ELSE meant END AS product, buyer_id, purchase_date, amount, owned
  FROM p WHERE buyer_id IN (SELECT buyer_id FROM buyers)
)
SELECT o.provider_id, r.product, buyer_id, purchase_date,
       COUNT(*) FILTER (owned) AS old_txns, CAST(SUM(amount) FILTER (owned) AS DECIMAL(28, 2)) AS old_total,
       COUNT(*) AS new_txns, CAST(SUM(amount) AS DECIMAL(28, 2)) AS new_total
FROM r JOIN product_owners o ON r.product = o.product_id
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > COUNT(*) FILTER (owned)
