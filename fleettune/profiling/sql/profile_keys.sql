{{profiling/key_figures | order_id | true}}
UNION ALL {{profiling/key_figures | customer_id | customer_id NOTNULL}}
UNION ALL {{profiling/key_figures | order_date,status | order_date NOTNULL OR status NOTNULL}}
UNION ALL
{{profiling/key_figures | customer_id,order_date,status | customer_id NOTNULL OR order_date NOTNULL OR status NOTNULL}}
