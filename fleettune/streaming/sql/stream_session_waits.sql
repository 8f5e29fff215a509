SELECT instance_id, date_trunc('minute', sampled_at) AS minute_start, wait_class, count(*) AS sample_count,
       count(DISTINCT (sid, serial_no)) AS session_count, count(blocking_session) AS blocked_count,
       max(seconds_in_wait) AS longest_wait_seconds
FROM (SELECT DISTINCT * FROM session_samples)
WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class <> 'Idle'
GROUP BY ALL
