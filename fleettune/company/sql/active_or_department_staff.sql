SELECT employee_id, first_name, last_name, status
FROM (FROM employees WHERE status = 'Active' UNION FROM employees WHERE department_id = 1)
