WITH p AS (SELECT DISTINCT * FROM purchases),
r AS (
  SELECT p.*, o.product_id AS owned, o.provider_id AS owner,
         (SELECT min(product_id) FROM product_owners m WHERE lower(trim(m.product_id, ' ')) = lower(trim(p.product, ' '))) AS meant,
         p.buyer_id IN (SELECT buyer_id FROM buyers) AS known
  FROM p LEFT JOIN product_owners o ON o.product_id = p.product)
SELECT purchase_id,
       CASE WHEN product IS NULL THEN 'no_product' WHEN owned IS NULL AND meant IS NOT NULL THEN 'misspelled_product'
            WHEN owned IS NULL THEN 'unowned_product' ELSE 'unknown_buyer' END AS reason,
       (SELECT provider_id FROM product_owners WHERE product_id = coalesce(owned, meant)) AS provider_id,
       coalesce(owned, meant) AS likely_product, product, buyer_id, purchase_date, amount
FROM r WHERE owned IS NULL OR NOT known
