SELECT employee_id, {{company/full_name}} AS employee_name, department_name
FROM employees JOIN departments USING (department_id)
WHERE employee_id = 1
