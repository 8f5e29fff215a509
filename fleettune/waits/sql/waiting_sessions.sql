SELECT DISTINCT * EXCLUDE (blocking_session)
FROM session_samples
WHERE status = 'ACTIVE' AND username IS NOT NULL AND wait_class <> 'Idle'
ORDER BY instance_id, sampled_at, seconds_in_wait DESC NULLS FIRST, sid
