SELECT employee_id, first_name, last_name, salary FROM employees WHERE salary > 50000
