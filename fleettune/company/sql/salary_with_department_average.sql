SELECT employee_id, {{company/full_name}} AS employee_name, salary,
       CASE WHEN department_id IS NOT NULL THEN avg(salary) OVER (PARTITION BY department_id) END
           AS dept_avg_salary
FROM employees
