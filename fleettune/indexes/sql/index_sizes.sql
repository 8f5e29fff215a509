SELECT instance_id, object_id, index_id, export_id, table_name, index_name, index_type, is_unique, status,
       bytes / 1048576 AS size_mb, num_rows, distinct_keys, clustering_factor, last_analyzed
FROM index_catalog JOIN ({{sources/latest_segments}}) USING (instance_id, schema_name)
WHERE segment_name = index_name
ORDER BY instance_id, size_mb DESC NULLS FIRST, object_id, index_id, export_id
