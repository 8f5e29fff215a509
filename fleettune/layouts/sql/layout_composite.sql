SELECT order_id, order_date, status, customer_id, total_amount
FROM customer_orders
WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND status = 'Delivered'
