WITH segments AS ({{sources/latest_segments}}), sized_tables AS (
    SELECT instance_id, object_id, table_name, bytes AS table_bytes
    FROM table_catalog JOIN segments USING (instance_id, schema_name)
    WHERE segment_name = table_name
), sized_indexes AS (
    SELECT instance_id, object_id, index_name, bytes
    FROM index_catalog
    LEFT JOIN (SELECT *, segment_name AS index_name FROM segments) USING (instance_id, schema_name, index_name)
), totals AS (
    SELECT instance_id, object_id, table_bytes, table_name, count(index_name) AS num_indexes, sum(bytes) AS used,
           {{functions/one_if_zero | table_bytes}} AS base
    FROM sized_tables LEFT JOIN sized_indexes USING (instance_id, object_id)
    GROUP BY ALL
)
SELECT instance_id, object_id, table_bytes, table_name,
       {{functions/rounded_ratio | table_bytes | 1048576 | 0.01}} AS table_size_mb, num_indexes,
       {{functions/rounded_ratio | used | 1048576 | 0.01}} AS total_index_size_mb,
       {{functions/rounded_ratio | 100 * used | base | 0.01}} AS index_to_table_pct
FROM totals
ORDER BY instance_id, total_index_size_mb DESC NULLS FIRST, object_id, table_bytes NULLS FIRST
