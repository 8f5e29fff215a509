SELECT customer_id, order_date, status, total_amount FROM customer_orders
