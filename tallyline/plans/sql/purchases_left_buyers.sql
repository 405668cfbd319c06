SELECT p.purchase_id, p.buyer_id, p.product, p.purchase_date, p.amount, b.first_name, b.last_name
FROM purchases p LEFT JOIN buyers b ON p.buyer_id = b.buyer_id
