SELECT DISTINCT buyer_id, rule FROM (
  SELECT buyer_id, 'duplicate_id' AS rule FROM buyers GROUP BY buyer_id HAVING COUNT(*) > 1
  UNION ALL SELECT buyer_id, 'null_first_name' FROM buyers WHERE first_name IS NULL
  UNION ALL SELECT buyer_id, 'null_last_name' FROM buyers WHERE last_name IS NULL
  UNION ALL SELECT buyer_id, 'first_name_too_long' FROM buyers WHERE length(first_name) > 100
  UNION ALL SELECT buyer_id, 'last_name_too_long' FROM buyers WHERE length(last_name) > 100
)
