SELECT *, COALESCE(client_name <> '' AND quantity > 0 AND amount > 0, FALSE) AS is_valid
FROM checkout_txns
