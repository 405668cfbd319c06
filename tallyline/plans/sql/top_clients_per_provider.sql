WITH t AS (
  SELECT provider_id, client_id, SUM(amount) AS total_amount
  FROM sale_log
  WHERE (event_time AT TIME ZONE 'UTC') >= TIMESTAMP '2026-03-16'
    AND (event_time AT TIME ZONE 'UTC') < TIMESTAMP '2026-03-17'
  GROUP BY provider_id, client_id
)
SELECT provider_id, client_id, total_amount FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY provider_id
                               ORDER BY total_amount DESC NULLS LAST, client_id ASC NULLS LAST) AS rn
  FROM t
) WHERE rn <= 10
