WITH sides AS (
    SELECT instance_id, schema_name, digest_text,
           count(*) FILTER (is_before) AS before_runs, count(*) FILTER (NOT is_before) AS after_runs,
           sum(duration_us) FILTER (is_before) AS old, sum(duration_us) FILTER (NOT is_before) AS new
    FROM (SELECT DISTINCT *, started_at < TIMESTAMP '2025-03-17' AS is_before FROM statement_log)
    WHERE duration_us IS NOT NULL AND digest_text IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (old, new), old / before_runs / 1000 AS before_avg_ms, new / after_runs / 1000 AS after_avg_ms,
       {{functions/rounded_ratio | 100 * (old * after_runs - new * before_runs) | old * after_runs | 0.01}}
           AS improvement_pct
FROM sides
WHERE before_runs >= 5 AND after_runs >= 5
