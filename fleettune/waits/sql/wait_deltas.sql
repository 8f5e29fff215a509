SELECT instance_id, event_name, snap_id, snap_time, previous_snap_id, waits_delta, time_delta_micro, was_reset
FROM ({{waits/reading_gains}})
