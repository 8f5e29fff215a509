SELECT '$1' AS key_name, (SELECT count(DISTINCT file_id) FROM customer_orders) AS file_count,
       count(*) / nullif(count(DISTINCT order_id), 0) AS files_per_lookup,
       100 * sum(row_count) / count(DISTINCT order_id) / (SELECT count(*) FROM customer_orders) AS rows_read_pct
FROM customer_orders JOIN ({{layouts/file_ranges | $1}}) ON $1 BETWEEN low_key AND high_key
