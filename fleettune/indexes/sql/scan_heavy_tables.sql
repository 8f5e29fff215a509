SELECT instance_id, object_id, schema_name, table_name, seq_scan, seq_tup_read, idx_scan,
       seq_tup_read // seq_scan AS avg_seq_read, {{functions/readable_size | data_length}} AS table_size
FROM table_catalog
WHERE schema_name = 'public' AND seq_scan > 50
ORDER BY instance_id, seq_tup_read DESC NULLS FIRST, object_id
