SELECT instance_id, object_id, index_id, schema_name AS db_name, table_name, index_name,
       index_io.count_star AS total_accesses, index_io.count_read, index_io.count_write
FROM index_catalog
WHERE schema_name = 'companydb' AND index_name IS NOT NULL AND index_io.count_star = 0
ORDER BY instance_id, table_name, index_name, object_id, index_id
