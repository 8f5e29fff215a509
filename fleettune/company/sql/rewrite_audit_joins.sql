WITH pairs(pair_name) AS (
    VALUES ('not_in'), ('exists'), ('department_average'), ('top_five'), ('having')
), slow(pair, id, headcount, mean) AS (
    SELECT 'not_in', customer_id, NULL, NULL FROM ({{company/customers_not_in_status}}) WHERE status = 'Delivered'
    UNION ALL SELECT 'exists', customer_id, NULL, NULL FROM ({{company/customer_spend}}) WHERE total_orders > 0
    UNION ALL SELECT 'department_average', employee_id, NULL, dept_avg_salary
              FROM ({{company/salary_with_department_average}})
    UNION ALL SELECT 'top_five', employee_id, NULL, NULL
              FROM (FROM employees ORDER BY salary DESC NULLS FIRST, employee_id LIMIT 5)
    UNION ALL SELECT 'having', department_id, emp_count, avg_salary FROM ({{company/department_headcounts}})
), fast(pair, id, headcount, mean) AS (
    SELECT 'not_in', customer_id, NULL, NULL FROM ({{company/customers_without_delivery}})
    UNION ALL SELECT 'exists', customer_id, NULL, NULL FROM ({{company/customers_with_orders}})
    UNION ALL SELECT 'department_average', employee_id, NULL, dept_avg_salary
              FROM ({{company/salary_vs_department}})
    UNION ALL SELECT 'top_five', employee_id, NULL, NULL
              FROM ({{company/top_paid_pages}}) WHERE null_order = 'first' AND page_no = 1
    UNION ALL SELECT 'having', department_id, emp_count, avg_salary FROM ({{company/department_salary_stats}})
)
SELECT *, only_before = 0 AND only_after = 0 AS same_rows FROM ({{company/rewrite_summary}})
