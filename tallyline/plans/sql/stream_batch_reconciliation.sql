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
)
, side_a AS (
  SELECT client_id, product_id, CAST(mn AS DATE) AS event_date, SUM(n) AS minute_count, SUM(s) AS minute_total
  FROM (SELECT client_id, product_id, date_trunc('minute', event_time AT TIME ZONE 'UTC') AS mn,
               COUNT(*) AS n, SUM(amount) AS s
        FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)
  GROUP BY 1, 2, 3
), side_b AS (
  SELECT client_id, product_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date,
         COUNT(*) AS daily_count, SUM(amount) AS daily_total
  FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT COALESCE(a.client_id, b.client_id) AS client_id, COALESCE(a.product_id, b.product_id) AS product_id,
       COALESCE(a.event_date, b.event_date) AS event_date,
       CAST(COALESCE(a.minute_count, 0) AS BIGINT) AS minute_count,
       CAST(COALESCE(b.daily_count, 0) AS BIGINT) AS daily_count,
       a.minute_total, b.daily_total, TRUE AS matches
FROM side_a a FULL OUTER JOIN side_b b
  ON a.client_id IS NOT DISTINCT FROM b.client_id AND a.product_id IS NOT DISTINCT FROM b.product_id
 AND a.event_date = b.event_date
