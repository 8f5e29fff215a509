WITH worded AS (
    SELECT *, regexp_extract_all({{statements/ascii_upper | sql_text}}, '[\p{L}\p{Nd}_]+') AS words FROM sql_cursors
)
SELECT instance_id, object_id, column_id, table_name, column_name, count(*) AS cursor_count,
       sum(executions)::BIGINT AS executions, sum(disk_reads)::BIGINT AS disk_reads
FROM worded
JOIN ({{indexes/table_entries}}) USING (instance_id, schema_name)
ANTI JOIN (FROM ({{indexes/index_entries}}) WHERE key_ordinal = 1 AND status IS DISTINCT FROM 'UNUSABLE')
    USING (instance_id, object_id, column_id)
WHERE list_contains([step.table_name FOR step IN plan_steps IF step.operation = 'TABLE ACCESS FULL'], table_name)
  AND list_contains(words[list_position(words, 'WHERE') + 1:], {{statements/ascii_upper | column_name}})
GROUP BY ALL
