SELECT '$1' AS key_name, count(*) AS num_rows, count(DISTINCT row($1)) AS distinct_keys,
       count(DISTINCT file_id) AS file_count,
       count(*) FILTER (file_id IS DISTINCT FROM previous_file) AS clustering_factor
FROM (
    SELECT *, lag(file_id) OVER (ORDER BY $1, file_id) AS previous_file
    FROM customer_orders
    WHERE $2
)
