{{profiling/column_histogram | employees | status}}
UNION ALL {{profiling/column_histogram | employees | department_id}}
UNION ALL {{profiling/column_histogram | employees | salary}}
UNION ALL {{profiling/column_histogram | customer_orders | status}}
UNION ALL {{profiling/column_histogram | customer_orders | customer_id}}
UNION ALL {{profiling/column_histogram | customer_orders | order_date}}
UNION ALL {{profiling/column_histogram | customer_orders | total_amount}}
