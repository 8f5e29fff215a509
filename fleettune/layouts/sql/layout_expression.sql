SELECT employee_id, upper(email) AS email_upper, email FROM employees
