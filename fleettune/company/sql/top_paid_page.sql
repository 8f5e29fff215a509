SELECT row_number() OVER (ORDER BY salary DESC NULLS FIRST, employee_id)::INT AS rank_no,
       employee_id, {{company/full_name}} AS full_name, job_title, salary
FROM employees
QUALIFY rank_no BETWEEN 6 AND 10
ORDER BY rank_no
