WITH timed AS (
    SELECT *, {{functions/rounded_ratio | time_waited_micro | 1000000 | 0.01}} AS time_waited_secs,
           {{functions/one_if_zero | total_waits}} AS waits
    FROM ({{waits/newest_readings}})
    WHERE wait_class <> 'Idle'
)
SELECT instance_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY time_waited_secs DESC NULLS FIRST, event_name)::INT
           AS rank_no,
       snap_id, event_name, wait_class, total_waits, time_waited_secs,
       {{functions/rounded_ratio | time_waited_micro | 1000000 * waits::HUGEINT | 0.0001}} AS avg_wait_secs
FROM timed
QUALIFY rank_no <= 10
