SELECT 'emp_email_upper' AS layout_name, employee_id, first_name, last_name, email, NULL AS salary
FROM employees
WHERE upper(email) = 'PROBE@EXAMPLE.COM'
UNION ALL
SELECT 'emp_dept_status', employee_id, first_name, last_name, NULL, salary
FROM employees
WHERE department_id = 1 AND status = 'Active'
