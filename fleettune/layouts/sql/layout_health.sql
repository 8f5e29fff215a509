WITH files AS (
    SELECT *, coalesce(low_key < max(high_key) OVER (
        PARTITION BY key_name ORDER BY low_key, high_key, file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS misplaced
    FROM ({{layouts/file_ranges | order_id}} UNION ALL {{layouts/file_ranges | customer_id}})
), totals AS (
    SELECT key_name, count(*) FILTER (misplaced) AS wrong, greatest(count(low_key), 1) AS keyed FROM files GROUP BY ALL
)
SELECT files.*, {{functions/rounded_ratio | 100 * wrong | keyed | 0.01}} AS fragmentation_pct
FROM files JOIN totals USING (key_name)
