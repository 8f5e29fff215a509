WITH sizes AS (
    SELECT instance_id, schema_name, segment_name, sum(bytes)::BIGINT AS bytes
    FROM ({{sources/latest_segments}})
    GROUP BY ALL
)
SELECT instance_id, object_id, index_id, schema_name, table_name, index_name, pct_deleted, index_bytes, table_bytes
FROM index_catalog
JOIN (SELECT * EXCLUDE (index_name) FROM ({{indexes/index_deleted_share}})) USING (instance_id, object_id, index_id)
LEFT JOIN sizes own(instance_id, schema_name, index_name, index_bytes) USING (instance_id, schema_name, index_name)
LEFT JOIN sizes base(instance_id, schema_name, table_name, table_bytes) USING (instance_id, schema_name, table_name)
WHERE status = 'VALID' AND pct_deleted > 20
