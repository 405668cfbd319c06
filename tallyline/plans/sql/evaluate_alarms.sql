-- A breaching period fires when the rule's previous periods - 1 periods all breach too.
WITH m AS (
  SELECT metric, CAST(floor(epoch(event_time) / 300) AS BIGINT) AS period, AVG(value) AS mean_value
  FROM metric_points WHERE value IS NOT NULL GROUP BY 1, 2
), b AS (
  SELECT r.rule_name, r.metric, r.periods, m.period, m.mean_value
  FROM m JOIN alarm_rules r ON m.metric = r.metric
  WHERE (r.comparison = 'GreaterThanThreshold' AND m.mean_value > r.threshold)
     OR (r.comparison = 'LessThanThreshold' AND m.mean_value < r.threshold)
     OR (r.comparison = 'GreaterThanOrEqualToThreshold' AND m.mean_value >= r.threshold)
)
SELECT b.rule_name, b.metric, to_timestamp(b.period * 300) AS period_start, b.mean_value
FROM b
WHERE (SELECT COUNT(*) FROM b b2
       WHERE b2.rule_name = b.rule_name AND b2.period BETWEEN b.period - b.periods + 1 AND b.period) = b.periods
