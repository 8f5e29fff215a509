SELECT department_id, count(*) AS emp_count, avg(salary) AS avg_salary
FROM employees
WHERE department_id IN (1, 2, 3)
GROUP BY ALL
