SELECT * FROM customers ANTI JOIN (FROM customer_orders WHERE status = 'Delivered') USING (customer_id)
