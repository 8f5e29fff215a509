WITH RECURSIVE samples AS (SELECT DISTINCT * FROM session_samples), walks AS (
    SELECT instance_id, sampled_at, sid, seconds_in_wait, [sid] AS visited, blocking_session AS ahead
    FROM samples
    WHERE blocking_session IS NOT NULL
    UNION ALL
    SELECT instance_id, sampled_at, w.sid, w.seconds_in_wait, list_append(visited, ahead), s.blocking_session
    FROM walks w JOIN samples s USING (instance_id, sampled_at)
    WHERE s.sid = ahead AND s.blocking_session IS NOT NULL AND NOT list_contains(visited, ahead)
)
SELECT *, list_contains(visited, ahead) AS loops
FROM walks
QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY instance_id, sampled_at, sid)
