SELECT p.* FROM purchases p
WHERE p.product IN (SELECT product_id FROM product_owners WHERE provider_id = '2')
