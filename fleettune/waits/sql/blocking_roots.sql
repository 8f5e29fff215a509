SELECT instance_id, sampled_at, sid,
       CASE WHEN loops THEN 'CYCLE' WHEN serial_no IS NULL THEN 'MISSING' ELSE 'ROOT' END AS outcome,
       CASE WHEN NOT loops THEN ahead END AS root_sid,
       CASE WHEN NOT loops THEN serial_no END AS root_serial_no,
       CASE WHEN NOT loops THEN len(visited) END AS depth,
       CASE WHEN NOT loops THEN count(*) OVER (PARTITION BY instance_id, sampled_at, ahead) END AS root_waiters
FROM ({{waits/blocker_walks}})
LEFT JOIN (SELECT DISTINCT instance_id, sampled_at, sid AS ahead, serial_no FROM session_samples)
    USING (instance_id, sampled_at, ahead)
