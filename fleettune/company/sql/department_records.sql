SELECT * FROM employees WHERE department_id = 1
