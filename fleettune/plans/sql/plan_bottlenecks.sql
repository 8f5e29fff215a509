WITH RECURSIVE steps AS ({{plans/plan_steps}}), costliest AS (
    SELECT instance_id, sql_id, child_number, step_id, parent_id, operation, table_name,
           (step_cost - (
               SELECT coalesce(sum(c.step_cost), 0) FROM steps c
               WHERE c.instance_id = s.instance_id AND c.sql_id = s.sql_id AND c.child_number = s.child_number
                 AND c.parent_id = s.step_id AND c.parent_id < c.step_id
           ))::BIGINT AS own_cost
    FROM steps s
    WHERE step_cost IS NOT NULL
), climb AS (
    SELECT *, step_id AS top_id, 0::BIGINT AS depth, coalesce(operation, '') AS operation_path
    FROM costliest
    QUALIFY row_number() OVER (PARTITION BY instance_id, sql_id, child_number ORDER BY own_cost DESC, step_id) = 1
    UNION ALL
    SELECT instance_id, sql_id, child_number, c.step_id, p.parent_id, c.operation, c.table_name, own_cost,
           p.step_id, depth + 1, coalesce(p.operation, '') || ' > ' || operation_path
    FROM climb c JOIN steps p USING (instance_id, sql_id, child_number)
    WHERE p.step_id = c.parent_id AND p.step_id < c.top_id
)
SELECT * EXCLUDE (parent_id, top_id)
FROM climb
QUALIFY depth = max(depth) OVER (PARTITION BY instance_id, sql_id, child_number)
