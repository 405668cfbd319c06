WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs)
SELECT error_type, CAST(COUNT(*) AS BIGINT) AS errors
FROM r WHERE lower(trim(status)) = 'error' GROUP BY error_type
