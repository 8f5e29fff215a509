SELECT *, est_rows IS NOT NULL AND actual_rows IS NOT NULL
              AND (greatest(est_rows, 1) >= 10 * greatest(actual_rows, 1)::HUGEINT
                   OR greatest(actual_rows, 1) >= 10 * greatest(est_rows, 1)::HUGEINT) AS is_off
FROM (SELECT * EXCLUDE (plan_steps), unnest(plan_steps, recursive := true) FROM sql_cursors)
