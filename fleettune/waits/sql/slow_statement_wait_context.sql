WITH gains AS (
    SELECT *, lag(time_waited_micro) OVER (PARTITION BY instance_id, event_name ORDER BY snap_id) AS old,
           CASE WHEN time_waited_micro < old THEN time_waited_micro ELSE time_waited_micro - old END AS gain
    FROM (SELECT DISTINCT * FROM wait_history)
    WHERE time_waited_micro IS NOT NULL
), winners AS (
    SELECT instance_id, snap_id, event_name AS top_event, gain AS top_gain_micro
    FROM gains
    WHERE gain IS NOT NULL AND wait_class <> 'Idle'
    QUALIFY row_number() OVER (PARTITION BY instance_id, snap_id ORDER BY gain DESC, event_name) = 1
), placed AS (
    SELECT DISTINCT statement_id, instance_id, started_at, duration_us, (
        SELECT snap_id FROM (SELECT DISTINCT instance_id, snap_id, snap_time FROM wait_history) h
        WHERE h.instance_id = s.instance_id AND snap_time > started_at
        ORDER BY snap_time, snap_id LIMIT 1
    ) AS snap_id
    FROM statement_log s
    WHERE duration_us > 1000000
)
SELECT * FROM placed LEFT JOIN winners USING (instance_id, snap_id)
