SELECT instance_id, object_id, index_id, i.table_name, is_unique, index_name, key_ordinal, column_name, descend,
       distinct_keys, index_type
FROM ({{indexes/index_entries}}) i
LEFT JOIN ({{indexes/table_entries}}) t USING (instance_id, object_id, column_id)
WHERE i.table_name = 'Employees' AND key_ordinal > 0
ORDER BY instance_id, object_id, is_primary_key DESC, index_id, key_ordinal, column_id
