-- A breaching period is covered when a fired one ends the unbroken run from it on.
WITH m AS (
  SELECT metric, CAST(floor(epoch(event_time) / 300) AS BIGINT) AS period, AVG(value) AS mean_value
  FROM metric_points WHERE value IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT r.rule_name, r.metric, r.periods, m.period, m.mean_value
  FROM m JOIN alarm_rules r ON m.metric = r.metric
  WHERE (r.comparison = 'GreaterThanThreshold' AND m.mean_value > r.threshold)
     OR (r.comparison = 'LessThanThreshold' AND m.mean_value < r.threshold)
     OR (r.comparison = 'GreaterThanOrEqualToThreshold' AND m.mean_value >= r.threshold)
), fired AS (
  SELECT b.rule_name, b.period FROM b WHERE (SELECT COUNT(*) FROM b b2
    WHERE b2.rule_name = b.rule_name AND b2.period BETWEEN b.period - b.periods + 1 AND b.period) = b.periods
), covered AS (
  SELECT b.rule_name, b.period FROM b WHERE EXISTS (SELECT 1 FROM fired f WHERE f.rule_name = b.rule_name AND f.period >= b.period
    AND (SELECT COUNT(*) FROM b b2 WHERE b2.rule_name = b.rule_name AND b2.period BETWEEN b.period AND f.period) = f.period - b.period + 1)
), numbered AS (
  SELECT period, period - row_number() OVER (ORDER BY period) AS island FROM (SELECT DISTINCT period FROM covered)
), i AS (
  SELECT to_timestamp(min(period) * 300) AS start_time, to_timestamp((max(period) + 1) * 300) AS end_time,
         list_sort(list(DISTINCT rule_name)) AS rule_names
  FROM numbered JOIN covered USING (period) GROUP BY island
), r AS (
  SELECT DISTINCT ON (run_id) * FROM job_runs WHERE lower(trim(status, ' ')) = 'error'
)
SELECT i.*,
  (SELECT COUNT(*) FROM r WHERE run_time >= start_time AND run_time < end_time) AS failed_runs,
  COALESCE((SELECT list_sort(list(DISTINCT job_name)) FROM r WHERE run_time >= start_time AND run_time < end_time), []) AS failed_jobs,
  (SELECT COUNT(*) FROM api_requests WHERE event_time >= start_time AND event_time < end_time) AS requests,
  (SELECT COUNT(*) FROM api_requests WHERE event_time >= start_time AND event_time < end_time AND status_code BETWEEN 500 AND 599) AS server_errors,
  (SELECT avg(latency_ms) FROM api_requests WHERE event_time >= start_time AND event_time < end_time) AS latency_ms
FROM i
