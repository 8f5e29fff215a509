SELECT customer_id, first_name, last_name, count(*) AS total_orders
FROM customers JOIN customer_orders USING (customer_id)
GROUP BY ALL
HAVING total_orders > 1
