SELECT * FROM purchases WHERE purchase_date >= DATE '2026-01-01'
