SELECT transaction_id,
       client_id || '#' || product_id || '#' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS metric_key
FROM sale_log
