SELECT customer_id, {{company/full_name}} AS customer_name,
       count(*) AS total_orders, sum(total_amount) AS total_spent
FROM customers JOIN customer_orders USING (customer_id)
GROUP BY ALL
