SELECT instance_id, object_id, table_name,
       {{functions/rounded_ratio | data_length | 1048576 | 0.01}} AS data_mb,
       {{functions/rounded_ratio | index_length | 1048576 | 0.01}} AS index_mb,
       {{functions/rounded_ratio | data_length::HUGEINT + index_length | 1048576 | 0.01}} AS total_mb,
       num_rows AS est_rows
FROM table_catalog
WHERE schema_name = 'companydb'
ORDER BY instance_id, total_mb DESC NULLS LAST, object_id
