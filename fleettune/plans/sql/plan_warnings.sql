SELECT instance_id, sql_id, child_number, count(*) AS step_count,
       count(*) FILTER (operation = 'TABLE ACCESS FULL') AS full_scans,
       count(*) FILTER (step_cost > 10000) AS high_cost_steps,
       count(*) FILTER (operation = 'CARTESIAN JOIN') AS cartesian_joins,
       count(*) FILTER (operation LIKE 'SORT%') AS sorts,
       count(*) FILTER (is_off) AS misestimates,
       count(*) FILTER (operation IN ('INDEX RANGE SCAN', 'INDEX UNIQUE SCAN', 'HASH JOIN', 'NESTED LOOPS'))
           AS good_steps,
       full_scans + high_cost_steps + cartesian_joins + sorts + misestimates > 0 AS has_warning
FROM ({{plans/plan_steps}})
GROUP BY instance_id, sql_id, child_number
