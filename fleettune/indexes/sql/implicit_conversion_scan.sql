WITH tokenized AS (
    SELECT instance_id, sql_id, child_number,
           [token FOR token IN regexp_extract_all(
                {{statements/ascii_upper | sql_text}},
                '(?s)/\*.*?(?:\*/|$)|--[^\n]*|''(?:[^'']|'''')*''?|[\p{L}\p{Nd}_]+|[<>=!]+|[^\x20\x09-\x0D]'
            ) IF token[:2] NOT IN ('/*', '--')] AS tokens
    FROM sql_cursors
), comparisons AS (
    SELECT instance_id, sql_id, child_number, tokens[place] AS word, tokens[place + 2] AS compared_with
    FROM (SELECT *, generate_subscripts(tokens, 1) AS place FROM tokenized)
    WHERE place > list_position(tokens, 'WHERE')
      AND regexp_full_match(tokens[place], '[\p{L}\p{Nd}_]+')
      AND regexp_full_match(tokens[place + 1], '[<>=!]+')
)
SELECT instance_id, sql_id, child_number, object_id, column_id, table_name, column_name, data_type,
       count(*) AS conversions, executions, elapsed_time
FROM comparisons
JOIN sql_cursors USING (instance_id, sql_id, child_number)
JOIN ({{indexes/table_entries}}) USING (instance_id, schema_name)
JOIN column_types USING (instance_id, object_id, column_id)
WHERE word = {{statements/ascii_upper | column_name}}
  AND list_contains([step.table_name FOR step IN plan_steps], table_name)
  AND (data_type = 'NUMBER' AND compared_with[1] = ''''
       OR data_type = 'VARCHAR' AND regexp_full_match(compared_with, '[0-9]+'))
GROUP BY ALL
