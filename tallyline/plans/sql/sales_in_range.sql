SELECT * FROM purchases WHERE purchase_id > 0 AND purchase_id <= 250000
