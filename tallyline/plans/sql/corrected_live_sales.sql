-- The first message of each transaction against the sum of the store's purchases.
WITH m AS (
  SELECT shard, msg_offset, arrival_time, decode(payload) AS s FROM sale_feed
), j AS (
  SELECT *, CASE WHEN COALESCE(json_valid(s), FALSE) THEN s END AS js FROM m
), o AS (
  SELECT * EXCLUDE (js), CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j
), parsed AS (
  SELECT shard, msg_offset, arrival_time,
    CASE WHEN json_type(obj, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(obj, '$.transaction_id') END AS transaction_id,
    CASE WHEN json_type(obj, '$.provider_id') = 'VARCHAR' THEN json_extract_string(obj, '$.provider_id') END AS provider_id,
    CASE WHEN json_type(obj, '$.product_id') = 'VARCHAR' THEN json_extract_string(obj, '$.product_id') END AS product_id,
    CASE WHEN json_type(obj, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN CAST(json_extract(obj, '$.amount') AS DOUBLE)
         WHEN json_type(obj, '$.amount') = 'VARCHAR' AND json_extract_string(obj, '$.amount') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS amount,
    CASE WHEN json_type(obj, '$.client_id') = 'VARCHAR' THEN json_extract_string(obj, '$.client_id') END AS client_id,
    CASE WHEN json_type(obj, '$.timestamp') = 'VARCHAR'
              AND regexp_matches(json_extract_string(obj, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
         THEN TRY_CAST(json_extract_string(obj, '$.timestamp') AS TIMESTAMPTZ) END AS event_time
  FROM o
), live AS (
  SELECT DISTINCT ON (transaction_id) * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount)
  FROM parsed WHERE transaction_id IS NOT NULL ORDER BY transaction_id, arrival_time, shard, msg_offset
), stored AS (
  SELECT transaction_id, CAST(SUM(amount) AS DECIMAL(28, 2)) AS store_amount
  FROM (SELECT DISTINCT ON (purchase_id) * FROM store_sales) GROUP BY 1
)
SELECT l.transaction_id, CASE WHEN s.transaction_id IS NULL THEN 'voided' ELSE 'amount' END AS change,
       provider_id, product_id, client_id, event_time, amount AS live_amount, store_amount
FROM live l LEFT JOIN stored s ON l.transaction_id = s.transaction_id
WHERE s.transaction_id IS NULL OR round(amount, 2) IS DISTINCT FROM CAST(store_amount AS DOUBLE)
