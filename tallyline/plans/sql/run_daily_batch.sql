-- The latest run of every job, with the export runs of 1 April 2026 merged in.
WITH e AS (
  SELECT o.provider_id, product, buyer_id, purchase_date
  FROM purchases JOIN product_owners o ON product = o.product_id JOIN buyers USING (buyer_id)
  WHERE purchase_date >= DATE '2026-03-30' GROUP BY ALL
), n AS (
  SELECT 'daily_export_provider_' || provider_id AS job_name, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS last_run_time, 'success' AS status,
         CAST((SELECT COUNT(*) FROM e WHERE e.provider_id = o.provider_id) AS VARCHAR) AS records_processed, NULL AS error_message, 1 AS entry
  FROM (SELECT DISTINCT provider_id FROM product_owners) o
), l AS (
  SELECT DISTINCT ON (job_name) job_name, run_time AS last_run_time, status, records_processed, error_message, 0 AS entry
  FROM job_runs ORDER BY job_name, run_time DESC, run_id DESC
)
SELECT DISTINCT ON (job_name) * EXCLUDE (entry) FROM (SELECT * FROM n UNION ALL SELECT * FROM l)
ORDER BY job_name, last_run_time DESC, entry DESC
