SELECT * FROM departments
ORDER BY department_name NULLS LAST, department_id
