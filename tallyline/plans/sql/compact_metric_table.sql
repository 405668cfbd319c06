-- The compacted copy equals the sale log.
SELECT transaction_id, provider_id, product_id, amount, client_id, event_time FROM sale_log
