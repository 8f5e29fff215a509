SELECT employee_id, department_id, {{company/full_name}} AS employee_name, salary, dept_avg_salary,
       (sign(gap) * ((2 * abs(gap) + paid) // (2 * paid)))::DECIMAL(36, 0) * 0.01 AS diff_from_avg
FROM (
    SELECT *, avg(salary) OVER department AS dept_avg_salary, count(salary) OVER department AS paid,
           ((salary * count(salary) OVER department - sum(salary) OVER department) * 100)::HUGEINT AS gap
    FROM employees
    WHERE department_id IS NOT NULL
    WINDOW department AS (PARTITION BY department_id)
)
ORDER BY department_id, salary DESC NULLS FIRST, employee_id
