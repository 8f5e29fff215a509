SELECT instance_id, snap_id,
       row_number() OVER (PARTITION BY instance_id, snap_id
                          ORDER BY time_waited_micro DESC NULLS FIRST, event_name)::INT AS rank_no,
       event_name, wait_class, total_waits, total_timeouts, time_waited_micro / 10000 AS time_waited_cs,
       time_waited_cs / {{functions/one_if_zero | total_waits}} AS average_wait_cs
FROM (SELECT DISTINCT * FROM wait_history)
WHERE wait_class <> 'Idle'
QUALIFY rank_no <= 15
