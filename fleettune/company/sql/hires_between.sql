SELECT employee_id, email, hire_date
FROM employees
WHERE hire_date >= DATE '2020-01-01' AND hire_date <= DATE '2020-12-31'
