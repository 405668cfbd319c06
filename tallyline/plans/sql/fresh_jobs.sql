-- Jobs whose latest run succeeded on 2026-03-30, with the record count as a number.
WITH l AS (
  SELECT job_name, run_time AS last_run_time, status, records_processed
  FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY job_name ORDER BY run_time DESC, run_id DESC) AS rn
    FROM job_runs
  ) WHERE rn = 1
)
SELECT job_name, last_run_time, TRY_CAST(replace(records_processed, ',', '') AS BIGINT) AS records
FROM l
WHERE lower(trim(status)) = 'success'
  AND CAST(last_run_time AT TIME ZONE 'UTC' AS DATE) = DATE '2026-03-30'
