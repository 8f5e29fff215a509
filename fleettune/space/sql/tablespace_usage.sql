WITH sums AS (
    SELECT instance_id, captured_at, tablespace_name,
           sum(bytes) FILTER (view_name = 'data_files') AS total, sum(bytes) FILTER (view_name = 'free_space') AS free
    FROM ({{sources/tablespace_lines}})
    GROUP BY ALL
    HAVING count(DISTINCT view_name) = 2
)
SELECT instance_id, captured_at, tablespace_name,
       {{functions/rounded_ratio | total | 1048576 | 0.01}} AS total_mb,
       {{functions/rounded_ratio | total - free | 1048576 | 0.01}} AS used_mb,
       {{functions/rounded_ratio | free | 1048576 | 0.01}} AS free_mb,
       {{functions/rounded_ratio | 100 * (total - free) | total | 0.01}} AS pct_used
FROM sums
ORDER BY instance_id, captured_at, pct_used DESC NULLS FIRST, tablespace_name
