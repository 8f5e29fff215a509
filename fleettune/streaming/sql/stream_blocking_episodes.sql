WITH marked AS (
    SELECT *, (sampled_at <= lag(sampled_at) OVER (PARTITION BY instance_id, sid, serial_no ORDER BY sampled_at)
                             + INTERVAL 15 SECOND) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM session_samples)
    WHERE blocking_session IS NOT NULL
)
SELECT instance_id, sid, serial_no, min(sampled_at) AS first_seen, max(sampled_at) AS last_seen,
       count(*) AS sample_count, arg_min(blocking_session, sampled_at) AS first_blocker,
       max(seconds_in_wait) AS longest_wait_seconds
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY instance_id, sid, serial_no ORDER BY sampled_at) AS episode
    FROM marked
)
GROUP BY instance_id, sid, serial_no, episode
