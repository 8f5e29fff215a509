SELECT instance_id, object_id, index_id, column_id, i.table_name, index_name, index_type, is_unique, status,
       column_name, key_ordinal, descend, distinct_keys
FROM ({{indexes/index_entries}}) i
LEFT JOIN ({{indexes/table_entries}}) t USING (instance_id, object_id, column_id)
WHERE i.table_name IN ('EMPLOYEES', 'Employees', 'Orders') AND is_included_column IS NOT TRUE
ORDER BY instance_id, index_name NULLS LAST, key_ordinal NULLS LAST, object_id, index_id, column_id
