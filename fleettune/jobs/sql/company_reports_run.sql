SELECT 'department_staff' AS report, employee_id AS item_id, full_name AS label, salary::DECIMAL(38, 2) AS amount
FROM ({{company/active_department_staff}})
UNION ALL SELECT 'high_earners', employee_id, {{company/full_name}}, salary FROM ({{company/high_earners}})
UNION ALL SELECT 'employee_department', employee_id, department_name, NULL FROM ({{company/employee_department}})
UNION ALL SELECT 'departments', department_id, department_name, budget FROM departments
UNION ALL SELECT 'monthly_revenue', order_year * 100 + order_month, NULL, total_revenue
          FROM ({{company/monthly_revenue}})
UNION ALL SELECT 'customer_spend', customer_id, customer_name, total_spent FROM ({{company/customer_spend}})
