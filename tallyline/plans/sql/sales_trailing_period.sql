SELECT * FROM purchases WHERE purchase_date >= DATE '2025-09-30'
