SELECT '$1' AS table_name, '$2' AS column_name,
       CASE WHEN few THEN place ELSE (254 * so_far + total - 1) // total END::INT AS bucket_no,
       CASE WHEN few THEN 'FREQUENCY' ELSE 'HEIGHT BALANCED' END AS kind,
       min($2)::VARCHAR AS low_value, max($2)::VARCHAR AS high_value,
       count(*) AS row_count, count(DISTINCT $2) AS num_distinct
FROM (
    SELECT $2, dense_rank() OVER (ORDER BY $2) AS place, count(*) OVER (ORDER BY $2) AS so_far,
           count(*) OVER () AS total, count(DISTINCT $2) OVER () <= 254 AS few
    FROM $1
    WHERE $2 IS NOT NULL
)
GROUP BY ALL
