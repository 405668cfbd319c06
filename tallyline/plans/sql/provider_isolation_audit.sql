SELECT s.provider_id, s.product_id, any_value(o.provider_id) AS owner_id, count(*) AS event_count,
       sum(s.amount) FILTER (WHERE NOT isnan(s.amount)) AS total_amount,
       min(s.event_time) AS first_time, max(s.event_time) AS last_time
FROM sale_log s LEFT JOIN product_owners o ON o.product_id = s.product_id
WHERE s.provider_id IS NOT NULL AND s.product_id IS NOT NULL AND o.provider_id IS DISTINCT FROM s.provider_id
GROUP BY s.provider_id, s.product_id
