SELECT '$1' AS table_name, '$2' AS column_name, count($2) AS num_distinct,
       100 * max(held) FILTER ($2 IS NOT NULL) / sum(held) AS top_value_pct
FROM (SELECT $2, count(*) AS held FROM $1 GROUP BY ALL)
