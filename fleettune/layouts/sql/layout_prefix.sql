SELECT employee_id, first_name, last_name FROM employees WHERE starts_with(last_name, 'Ma')
