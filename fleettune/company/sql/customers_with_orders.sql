SELECT * FROM customers SEMI JOIN customer_orders USING (customer_id)
