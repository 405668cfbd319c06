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
  SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS prior
  FROM batches
), marked AS (
  SELECT t.*, k.prior FROM timed t JOIN marks k ON t.batch = k.batch
), final AS (SELECT max(et) - INTERVAL 1 MINUTE AS w FROM timed)
SELECT client_id || '#' || product_id || '#' || strftime(window_start, '%Y-%m-%d') AS metric_key,
       client_id, product_id, window_start, txn_count, total_amount
FROM (
  SELECT date_trunc('minute', et) AS window_start, client_id, product_id,
         CAST(COUNT(*) AS BIGINT) AS txn_count, SUM(amount) AS total_amount
  FROM marked WHERE prior IS NULL OR date_trunc('minute', et) + INTERVAL 1 MINUTE > prior
  GROUP BY 1, 2, 3
) WHERE window_start + INTERVAL 1 MINUTE <= (SELECT w FROM final)
