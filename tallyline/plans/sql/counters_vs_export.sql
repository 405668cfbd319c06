-- Live counters and batch export of the same sales, per owner of the product and day.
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
), timed AS (
  SELECT *, date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS batch,
         event_time AT TIME ZONE 'UTC' AS et
  FROM parsed WHERE event_time IS NOT NULL
), batches AS (
  SELECT batch, max(et) AS bmax FROM timed GROUP BY batch
), marks AS (
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS prior
  FROM batches
), marked AS (
  SELECT t.*, k.prior FROM timed t JOIN marks k ON t.batch = k.batch
), live AS (
  SELECT o.provider_id, CAST(et AS DATE) AS day, COUNT(*) AS n, SUM(CASE WHEN NOT isnan(amount) THEN amount END) AS total
  FROM marked JOIN product_owners o USING (product_id)
  WHERE prior IS NULL OR date_trunc('day', et) + INTERVAL 1 DAY > prior GROUP BY 1, 2
), sales AS (
  SELECT DISTINCT ON (purchase_id) * FROM store_sales
), exported AS (
  SELECT o.provider_id, purchase_date AS day, COUNT(*) AS n, SUM(amount) AS total
  FROM sales JOIN product_owners o ON product = o.product_id
  WHERE buyer_id IN (SELECT buyer_id FROM buyers WHERE buyer_id IS NOT NULL) GROUP BY 1, 2
)
SELECT COALESCE(l.provider_id, e.provider_id) AS provider_id, COALESCE(l.day, e.day) AS day,
       COALESCE(l.n, 0) AS live_txns, COALESCE(e.n, 0) AS export_txns, COALESCE(e.n, 0) - COALESCE(l.n, 0) AS missing_txns,
       COALESCE(l.total, 0) AS live_total, CAST(COALESCE(e.total, 0) AS DECIMAL(28, 2)) AS export_total,
       round(CAST(COALESCE(e.total, 0) AS DOUBLE) - COALESCE(l.total, 0), 2) AS missing_total
FROM live l FULL JOIN exported e ON l.provider_id = e.provider_id AND l.day = e.day
