SELECT instance_id, date_trunc('week', snap_time)::DATE AS week_start, wait_class,
       sum(waits_delta)::BIGINT AS waits, sum(time_delta_micro)::BIGINT AS time_waited_micro,
       100 * sum(time_delta_micro) / nullif(sum(sum(time_delta_micro)) OVER (PARTITION BY instance_id, week_start), 0)
           AS share_pct
FROM ({{waits/reading_gains}})
WHERE previous_snap_id IS NOT NULL AND wait_class <> 'Idle'
GROUP BY instance_id, week_start, wait_class
