-- The split read returns the purchases table, every copy once.
SELECT purchase_id, buyer_id, product, purchase_date, amount FROM purchases
