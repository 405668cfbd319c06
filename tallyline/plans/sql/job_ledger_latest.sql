-- Latest run per job by (run_time, run_id), values as stored.
SELECT job_name, run_id, run_time AS last_run_time, status, records_processed, error_message
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_name ORDER BY run_time DESC, run_id DESC) AS rn
  FROM job_runs
) WHERE rn = 1
