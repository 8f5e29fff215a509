SELECT employee_id, {{company/full_name}} AS employee_name, department_name, salary
FROM employees JOIN departments USING (department_id)
WHERE status = 'Active'
ORDER BY salary DESC NULLS FIRST, employee_id
