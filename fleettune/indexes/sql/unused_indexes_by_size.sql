SELECT instance_id, object_id, index_id, schema_name, table_name, index_name, idx_scan AS times_used,
       {{functions/readable_size | size_bytes}} AS index_size
FROM index_catalog
WHERE schema_name = 'public' AND idx_scan = 0
ORDER BY instance_id, size_bytes DESC NULLS FIRST, object_id, index_id
