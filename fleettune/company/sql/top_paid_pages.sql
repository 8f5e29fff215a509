SELECT null_order, place::INT AS rank_no, ((place + 4) // 5)::INT AS page_no,
       employee_id, {{company/full_name}} AS full_name, job_title, salary
FROM (
    SELECT 'first' AS null_order, row_number() OVER (ORDER BY salary DESC NULLS FIRST, employee_id) AS place, *
    FROM employees
    UNION ALL
    SELECT 'last', row_number() OVER (ORDER BY salary DESC NULLS LAST, employee_id), * FROM employees
)
WHERE place <= 10
