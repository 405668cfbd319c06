SELECT s.department_id, d.dept_name, CAST(SUM(s.salary) AS DOUBLE) / NULLIF(COUNT(s.salary), 0) AS avg_salary
FROM staff s JOIN departments d ON s.department_id = d.department_id
GROUP BY s.department_id, d.dept_name
