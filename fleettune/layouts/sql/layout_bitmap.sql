SELECT status, department_id, count(*) AS employee_count,
       (sum(count(*)) OVER (PARTITION BY status))::BIGINT AS status_count
FROM employees
GROUP BY status, department_id
