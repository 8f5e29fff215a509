WITH plans AS (
    SELECT instance_id, sql_id, plan_hash, sum(elapsed_time) AS elapsed, sum(executions) AS runs,
           elapsed / runs AS mean, max((loaded_at, child_number)) AS recency
    FROM sql_cursors
    WHERE executions > 0
    GROUP BY instance_id, sql_id, plan_hash
), newest AS (
    FROM plans QUALIFY row_number() OVER (PARTITION BY instance_id, sql_id ORDER BY recency DESC) = 1
)
SELECT instance_id, sql_id, newest.plan_hash AS current_plan_hash, other.plan_hash AS best_plan_hash,
       newest.mean AS current_avg_us, other.mean AS best_avg_us, newest.mean / nullif(other.mean, 0) AS slowdown
FROM newest JOIN plans other USING (instance_id, sql_id)
WHERE newest.plan_hash <> other.plan_hash
QUALIFY row_number() OVER (PARTITION BY instance_id, sql_id ORDER BY other.mean, other.plan_hash) = 1
    AND other.mean > 0 AND newest.elapsed * other.runs >= 2 * other.elapsed * newest.runs
