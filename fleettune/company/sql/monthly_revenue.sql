SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS total_orders, sum(total_amount) AS total_revenue
FROM customer_orders
GROUP BY ALL
ORDER BY order_year NULLS LAST, order_month NULLS LAST
