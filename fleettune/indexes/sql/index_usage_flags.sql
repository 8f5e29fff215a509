SELECT instance_id, object_id, index_id, index_name, table_name, object_usage.*
FROM index_catalog
WHERE object_usage IS NOT NULL
ORDER BY instance_id, object_usage.used NULLS LAST, index_name NULLS LAST, object_id, index_id
