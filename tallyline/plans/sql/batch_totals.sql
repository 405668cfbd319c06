SELECT CAST(COUNT(*) AS BIGINT) AS txn_count,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity
FROM checkout_txns
