WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs)
SELECT job_name, CAST(COUNT(*) AS BIGINT) AS processed,
       CAST(COUNT(*) FILTER (WHERE lower(trim(status)) = 'error') AS BIGINT) AS errors,
       (COUNT(*) - COUNT(*) FILTER (WHERE lower(trim(status)) = 'error')) / greatest(COUNT(*), 1) * 100.0 AS success_rate
FROM r GROUP BY job_name
