SELECT * FROM (
  SELECT department_id, CAST(SUM(salary) AS DOUBLE) / COUNT(*) AS avg_salary
  FROM staff WHERE salary IS NOT NULL GROUP BY department_id
) WHERE avg_salary > 45000
