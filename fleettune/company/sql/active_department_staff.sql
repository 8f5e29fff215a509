SELECT employee_id, {{company/full_name}} AS full_name, job_title, salary
FROM employees
WHERE department_id = 1 AND status = 'Active'
