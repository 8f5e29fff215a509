SELECT department_id, count(*) AS emp_count, avg(salary) AS avg_salary,
       max(salary) AS max_salary, min(salary) AS min_salary
FROM employees
WHERE department_id IN (1, 2, 3) AND status = 'Active'
GROUP BY ALL
HAVING emp_count > 1
ORDER BY avg_salary DESC NULLS FIRST, department_id
