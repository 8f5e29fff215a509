WITH files AS ({{layouts/file_ranges | order_id}}), judged AS (
    SELECT file_id, 2 * row_count < (SELECT avg(row_count) FROM files) OR EXISTS (
        FROM files other
        WHERE other.file_id <> own.file_id AND other.low_key <= own.high_key AND own.low_key <= other.high_key
    ) AS rewritten
    FROM files own
)
SELECT order_id, customer_id, order_date, status, total_amount, file_id AS source_file_id, rewritten
FROM customer_orders JOIN judged USING (file_id)
