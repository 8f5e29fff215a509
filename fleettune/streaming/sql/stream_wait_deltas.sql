SELECT instance_id, snap_id, count(*) AS event_count, count(*) FILTER (was_reset) AS reset_count,
       sum(waits_delta)::BIGINT AS waits_delta, sum(time_delta_micro)::BIGINT AS time_delta_micro
FROM ({{waits/reading_gains}})
WHERE previous_snap_id IS NOT NULL AND wait_class <> 'Idle'
GROUP BY ALL
