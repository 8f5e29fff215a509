{{jobs/layout_figures | emp_email | employees | email | true}}
UNION ALL {{jobs/layout_figures | emp_dept | employees | department_id | true}}
UNION ALL {{jobs/layout_figures | emp_status | employees | status | true}}
UNION ALL {{jobs/layout_figures | emp_dept_status | employees | department_id, status | true}}
UNION ALL {{jobs/layout_figures | emp_email_upper | employees | upper(email) | true}}
UNION ALL {{jobs/layout_figures | emp_lastname | employees | last_name | true}}
UNION ALL {{jobs/layout_figures | emp_active | employees | department_id, salary | status = 'Active'}}
UNION ALL {{jobs/layout_figures | ord_date_status | customer_orders | order_date, status | true}}
UNION ALL {{jobs/layout_figures | ord_covering | customer_orders | customer_id, order_date, status | true}}
