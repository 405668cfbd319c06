WITH r AS (SELECT DISTINCT ON (run_id) * FROM job_runs)
SELECT job_name, CAST(COUNT(*) AS BIGINT) AS runs, AVG(seconds) AS avg_seconds, MAX(seconds) AS max_seconds
FROM r WHERE seconds IS NOT NULL GROUP BY job_name
