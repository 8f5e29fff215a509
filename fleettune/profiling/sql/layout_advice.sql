SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY num_distinct DESC, column_name)::INT AS key_position,
       CASE WHEN num_distinct <= 20 THEN 'BITMAP' ELSE 'SORTED' END AS advice
FROM (
    {{profiling/column_selectivity | employees | email}}
    UNION ALL {{profiling/column_selectivity | employees | last_name}}
    UNION ALL {{profiling/column_selectivity | employees | department_id}}
    UNION ALL {{profiling/column_selectivity | employees | status}}
    UNION ALL {{profiling/column_selectivity | employees | hire_date}}
    UNION ALL {{profiling/column_selectivity | customer_orders | customer_id}}
    UNION ALL {{profiling/column_selectivity | customer_orders | order_date}}
    UNION ALL {{profiling/column_selectivity | customer_orders | status}}
)
