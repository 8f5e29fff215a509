SELECT employee_id, first_name, last_name, email, email = 'probe@example.com' AS found_by_lower
FROM employees
WHERE upper(email) = 'PROBE@EXAMPLE.COM'
