SELECT p.purchase_id, p.buyer_id, p.product, p.purchase_date, p.amount, b.first_name, b.last_name,
       b.buyer_id AS buyer_key
FROM purchases p FULL OUTER JOIN buyers b ON p.buyer_id = b.buyer_id
