WITH m AS (
  SELECT shard, msg_offset, decode(payload) AS s FROM sale_feed
), j AS (
  SELECT *, CASE WHEN COALESCE(json_valid(s), FALSE) THEN s END AS js FROM m
), o AS (
  SELECT * EXCLUDE (js), CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM j
), r AS (
  SELECT shard, msg_offset, s,
    CASE
      WHEN obj IS NULL THEN 'not_json'
      WHEN json_type(obj, '$.transaction_id') IS NULL OR json_type(obj, '$.provider_id') IS NULL
        OR json_type(obj, '$.product_id') IS NULL OR json_type(obj, '$.amount') IS NULL
        OR json_type(obj, '$.client_id') IS NULL OR json_type(obj, '$.timestamp') IS NULL THEN 'missing_field'
      WHEN json_type(obj, '$.amount') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_amount'
      WHEN json_type(obj, '$.timestamp') <> 'NULL' AND (json_type(obj, '$.timestamp') <> 'VARCHAR'
        OR NOT regexp_matches(json_extract_string(obj, '$.timestamp'), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
        OR TRY_CAST(json_extract_string(obj, '$.timestamp') AS TIMESTAMPTZ) IS NULL) THEN 'bad_timestamp'
    END AS reason
  FROM o
)
SELECT shard, msg_offset, reason, s AS payload FROM r WHERE reason IS NOT NULL
