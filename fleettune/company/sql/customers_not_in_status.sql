SELECT 'Delivered' AS status, * FROM customers
WHERE customer_id NOT IN (SELECT o.customer_id FROM customer_orders o WHERE o.status = 'Delivered')
UNION ALL
SELECT 'Cancelled' AS status, * FROM customers
WHERE customer_id NOT IN (SELECT o.customer_id FROM customer_orders o WHERE o.status = 'Cancelled')
