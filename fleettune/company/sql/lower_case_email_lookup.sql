SELECT employee_id, first_name, last_name, email FROM employees WHERE email = 'probe@example.com'
