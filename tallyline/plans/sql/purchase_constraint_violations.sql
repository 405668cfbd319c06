SELECT DISTINCT purchase_id, rule FROM (
  SELECT purchase_id, 'duplicate_id' AS rule FROM purchases GROUP BY purchase_id HAVING COUNT(*) > 1
  UNION ALL SELECT purchase_id, 'unknown_buyer' FROM purchases
            WHERE buyer_id NOT IN (SELECT buyer_id FROM buyers WHERE buyer_id IS NOT NULL)
  UNION ALL SELECT purchase_id, 'null_product' FROM purchases WHERE product IS NULL
  UNION ALL SELECT purchase_id, 'null_amount' FROM purchases WHERE amount IS NULL
  UNION ALL SELECT purchase_id, 'product_too_long' FROM purchases WHERE length(product) > 100
  UNION ALL SELECT purchase_id, 'amount_precision' FROM purchases WHERE abs(amount) >= 100000000
)
