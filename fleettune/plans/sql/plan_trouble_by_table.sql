WITH per_cursor AS (
    SELECT instance_id, schema_name, table_name, sql_id, child_number, elapsed_time,
           count(*) FILTER (operation = 'TABLE ACCESS FULL') AS scans, count(*) FILTER (is_off) AS misses
    FROM ({{plans/plan_steps}})
    GROUP BY ALL
)
SELECT instance_id, object_id, schema_name, table_name, sum(scans)::BIGINT AS full_scans,
       sum(misses)::BIGINT AS misestimates, count(*) AS cursor_count, sum(elapsed_time)::BIGINT AS elapsed_time,
       CASE WHEN misestimates > 0 AND (stale_stats = 'YES' OR last_analyzed IS NULL) THEN 'GATHER STATISTICS'
            WHEN full_scans > 0 THEN 'REVIEW INDEXES' ELSE 'REVIEW PLANS' END AS advice
FROM per_cursor JOIN table_catalog USING (instance_id, schema_name, table_name)
WHERE scans + misses > 0
GROUP BY instance_id, object_id, schema_name, table_name, stale_stats, last_analyzed
