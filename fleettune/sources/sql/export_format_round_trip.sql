SELECT unnest(['csv', 'json', 'parquet']) AS format,
       instance_id, sql_id, child_number, sql_text, loaded_at, executions, elapsed_time
FROM sql_cursors
