SELECT client_name, SUM(amount) AS total_amount FROM checkout_txns GROUP BY client_name
