SELECT employee_id, email, hire_date FROM employees WHERE year(hire_date) = 2020
