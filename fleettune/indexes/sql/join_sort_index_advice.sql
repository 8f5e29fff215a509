WITH words AS (
    SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT instance_id, sql_id, child_number,
               regexp_extract_all({{statements/ascii_upper | sql_text}}, '[\p{L}\p{Nd}_]+') AS words
        FROM sql_cursors
    )
), opened AS (
    SELECT *,
           max(place) FILTER (word IN ('ON', 'ORDER', 'SELECT', 'FROM', 'JOIN', 'WHERE', 'GROUP', 'HAVING', 'UNION',
                                       'LIMIT', 'OFFSET', 'FETCH', 'FOR'))
               OVER (PARTITION BY instance_id, sql_id, child_number ORDER BY place) AS opener
    FROM words
), roles AS (
    SELECT DISTINCT instance_id, sql_id, child_number, word,
           CASE WHEN words[opener] = 'ON' AND place > opener THEN 'JOIN'
                WHEN words[opener:opener + 1] = ['ORDER', 'BY'] AND place > opener + 1 THEN 'ORDER BY' END AS role
    FROM opened
)
SELECT instance_id, object_id, column_id, role, table_name, column_name, count(*) AS cursor_count,
       sum(executions)::BIGINT AS executions, sum(elapsed_time)::BIGINT AS elapsed_time,
       sum(disk_reads)::BIGINT AS disk_reads
FROM roles
JOIN sql_cursors USING (instance_id, sql_id, child_number)
JOIN ({{indexes/table_entries}}) USING (instance_id, schema_name)
ANTI JOIN (FROM ({{indexes/index_entries}}) WHERE key_ordinal = 1 AND status IS DISTINCT FROM 'UNUSABLE')
    USING (instance_id, object_id, column_id)
WHERE role IS NOT NULL
  AND word = {{statements/ascii_upper | column_name}}
  AND list_contains([step.table_name FOR step IN plan_steps], table_name)
GROUP BY ALL
