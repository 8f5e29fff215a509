SELECT * EXCLUDE (num_rows)
FROM ({{profiling/column_figures | employees}} UNION ALL {{profiling/column_figures | customer_orders}})
