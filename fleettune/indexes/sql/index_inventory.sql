SELECT instance_id, object_id, index_id, column_id, t.table_name, index_name, index_type, is_unique,
       is_primary_key, key_ordinal, column_name, is_included_column
FROM ({{indexes/index_entries}}) i
JOIN ({{indexes/table_entries}}) t USING (instance_id, object_id, column_id)
WHERE t.table_name IN ('Employees', 'Orders', 'OrderDetails')
ORDER BY instance_id, t.table_name, index_name NULLS FIRST, key_ordinal NULLS FIRST, object_id, index_id, column_id
