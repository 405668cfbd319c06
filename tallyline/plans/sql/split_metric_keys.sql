WITH k AS (
  SELECT DISTINCT client_id || '#' || product_id || '#' || strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS metric_key
  FROM sale_log
)
SELECT metric_key, split_part(metric_key, '#', 1) AS client_id, split_part(metric_key, '#', 2) AS product_id,
       CAST(split_part(metric_key, '#', 3) AS DATE) AS key_date
FROM k WHERE metric_key IS NOT NULL
