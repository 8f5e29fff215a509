SELECT table_name, column_name, num_rows, num_nulls, num_distinct,
       CASE WHEN num_distinct = 0 THEN 'NONE' WHEN num_distinct <= 254 THEN 'FREQUENCY' ELSE 'HEIGHT BALANCED' END
           AS histogram,
       TIMESTAMP '2025-04-01' AS last_analyzed
FROM (
    {{profiling/column_figures | employees}}
    UNION ALL {{profiling/column_figures | departments}}
    UNION ALL {{profiling/column_figures | customers}}
    UNION ALL {{profiling/column_figures | customer_orders}}
)
