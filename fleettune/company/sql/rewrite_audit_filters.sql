WITH pairs(pair_name) AS (
    VALUES ('select_columns'), ('email_case'), ('typed_key'), ('hire_year'), ('or_union')
), slow(pair, id) AS (
    SELECT 'select_columns', employee_id FROM ({{company/department_records}})
    UNION ALL SELECT 'email_case', employee_id FROM ({{company/email_lookup}})
    UNION ALL SELECT 'typed_key', employee_id FROM employees WHERE employee_id = '5'
    UNION ALL SELECT 'hire_year', employee_id FROM ({{company/hires_in_year}})
    UNION ALL SELECT 'or_union', employee_id FROM employees WHERE status = 'Active' OR department_id = 1
), fast(pair, id) AS (
    SELECT 'select_columns', employee_id FROM ({{company/department_roster}})
    UNION ALL SELECT 'email_case', employee_id FROM ({{company/lower_case_email_lookup}})
    UNION ALL SELECT 'typed_key', employee_id FROM ({{company/employee_by_id}})
    UNION ALL SELECT 'hire_year', employee_id FROM ({{company/hires_between}})
    UNION ALL SELECT 'or_union', employee_id FROM ({{company/active_or_department_staff}})
)
SELECT *, only_before = 0 AND only_after = 0 AS same_rows FROM ({{company/rewrite_summary}})
