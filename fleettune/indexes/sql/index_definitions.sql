SELECT instance_id, object_id, index_id, schema_name, table_name, index_name, index_def
FROM index_catalog
WHERE schema_name = 'public' AND index_type <> 'HEAP'
ORDER BY instance_id, table_name, index_name NULLS LAST, object_id, index_id
