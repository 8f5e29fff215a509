SELECT employee_id, first_name, last_name, job_title FROM employees WHERE employee_id = 5
