SELECT *, coalesce(total_waits < old_waits OR time_waited_micro < old_time, false) AS was_reset,
       CASE WHEN was_reset THEN total_waits ELSE total_waits - old_waits END AS waits_delta,
       CASE WHEN was_reset THEN time_waited_micro ELSE time_waited_micro - old_time END AS time_delta_micro
FROM (
    SELECT *, lag(snap_id) OVER series AS previous_snap_id, lag(total_waits) OVER series AS old_waits,
           lag(time_waited_micro) OVER series AS old_time
    FROM (SELECT DISTINCT * FROM wait_history)
    WHERE total_waits IS NOT NULL AND time_waited_micro IS NOT NULL
    WINDOW series AS (PARTITION BY instance_id, event_name ORDER BY snap_id)
)
