SELECT customer_id, order_date, status, total_amount,
       count(*) FILTER (is_before) AS before_count, count(*) FILTER (NOT is_before) AS after_count,
       CASE WHEN before_count > after_count THEN 'before' ELSE 'after' END AS side
FROM (
    SELECT *, true AS is_before FROM customer_orders
    UNION ALL BY NAME
    SELECT *, false AS is_before FROM ({{company/live_orders}})
)
GROUP BY customer_id, order_date, status, total_amount
HAVING before_count <> after_count
