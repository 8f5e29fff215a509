SELECT order_id, customer_id, order_date, status, total_amount, version_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version_no DESC NULLS LAST) AS age
    FROM (SELECT *, false AS is_deleted FROM customer_orders UNION ALL BY NAME SELECT * FROM order_versions)
)
WHERE age = 1 AND NOT is_deleted
