SELECT instance_id, rank_no, sql_id, executions, avg_elapsed_secs,
       coalesce(COLUMNS(['step_count', 'full_scans', 'cartesian_joins', 'sorts', 'misestimates']), 0)
FROM ({{statements/expensive_statements}})
LEFT JOIN (FROM ({{plans/plan_warnings}}) WHERE child_number = 0) USING (instance_id, sql_id)
