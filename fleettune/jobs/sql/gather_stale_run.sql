WITH decision AS (
    SELECT 10 * count(DISTINCT version_no) > (SELECT count(*) FROM customer_orders) AS is_stale FROM order_versions
), analyzed_orders AS MATERIALIZED (
    SELECT * FROM ({{company/live_orders}}) WHERE (FROM decision)
    UNION ALL BY NAME
    SELECT * FROM customer_orders WHERE NOT (FROM decision)
), buckets AS (
    {{profiling/column_histogram | employees | employee_id}}
    UNION ALL {{profiling/column_histogram | employees | first_name}}
    UNION ALL {{profiling/column_histogram | employees | last_name}}
    UNION ALL {{profiling/column_histogram | employees | email}}
    UNION ALL {{profiling/column_histogram | employees | job_title}}
    UNION ALL {{profiling/column_histogram | employees | salary}}
    UNION ALL {{profiling/column_histogram | employees | department_id}}
    UNION ALL {{profiling/column_histogram | employees | status}}
    UNION ALL {{profiling/column_histogram | employees | hire_date}}
    UNION ALL {{profiling/column_histogram | analyzed_orders | order_id}}
    UNION ALL {{profiling/column_histogram | analyzed_orders | customer_id}}
    UNION ALL {{profiling/column_histogram | analyzed_orders | order_date}}
    UNION ALL {{profiling/column_histogram | analyzed_orders | status}}
    UNION ALL {{profiling/column_histogram | analyzed_orders | total_amount}}
), figures AS (
    SELECT table_name AS analyzed, column_name AS subject, bucket_no, kind, row_count, num_distinct FROM buckets
    UNION ALL {{jobs/key_counts | employees | department_id,status}}
    UNION ALL {{jobs/key_counts | analyzed_orders | order_date,status}}
    UNION ALL {{jobs/key_counts | analyzed_orders | customer_id,order_date,status}}
)
SELECT replace(analyzed, 'analyzed', 'customer') AS table_name, subject, bucket_no, kind, row_count, num_distinct,
       CASE WHEN analyzed = 'analyzed_orders' AND (FROM decision) THEN TIMESTAMP '2025-04-01'
            ELSE TIMESTAMP '2025-03-03' END AS last_analyzed
FROM figures
