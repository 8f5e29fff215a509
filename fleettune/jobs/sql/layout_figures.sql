SELECT '$1' AS layout_name, '$2' AS source_table, count(*) AS row_count, count(DISTINCT row($3)) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT $3 FROM $2 WHERE $4) WHERE COLUMNS(*) IS NOT NULL) AS null_key_rows
FROM $2
WHERE $4
