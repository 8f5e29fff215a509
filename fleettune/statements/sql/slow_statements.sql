SELECT DISTINCT statement_id, instance_id, started_at, schema_name, digest_text, duration_us, rows_examined, rows_sent,
       CASE WHEN used_index IS NOT FALSE THEN 'duration' WHEN duration_us > 1000000 THEN 'both' ELSE 'no_index' END
           AS reason
FROM statement_log
WHERE duration_us > 1000000 OR NOT used_index
