WITH c AS (
  SELECT endpoint, status_code, COUNT(*) AS request_count FROM api_requests GROUP BY 1, 2
), e AS (
  SELECT endpoint, COUNT(*) AS endpoint_requests, AVG(latency_ms) AS endpoint_latency_ms
  FROM api_requests GROUP BY 1
)
SELECT c.endpoint, c.status_code, CAST(c.request_count AS BIGINT) AS request_count,
       CAST(e.endpoint_requests AS BIGINT) AS endpoint_requests, e.endpoint_latency_ms
FROM c JOIN e ON c.endpoint = e.endpoint
