SELECT '$1' AS key_name, file_id, count(*) AS row_count, min($1) AS low_key, max($1) AS high_key
FROM customer_orders
GROUP BY file_id
