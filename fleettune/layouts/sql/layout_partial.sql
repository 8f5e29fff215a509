SELECT employee_id, department_id, salary FROM employees WHERE status = 'Active'
