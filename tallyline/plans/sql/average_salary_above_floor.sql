SELECT department_id, CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary
FROM staff WHERE salary > 50000 GROUP BY department_id
