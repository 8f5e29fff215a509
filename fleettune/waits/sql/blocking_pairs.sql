WITH samples AS (SELECT DISTINCT * FROM session_samples), pairs AS (
    SELECT instance_id, sampled_at, holder.sid AS blocking_sid, holder.username AS blocking_user,
           holder.status AS blocking_status, waiter.sid AS waiting_sid, waiter.username AS waiting_user,
           waiter.event AS wait_event, waiter.seconds_in_wait AS wait_seconds, holder.sql_id
    FROM samples waiter JOIN samples holder USING (instance_id, sampled_at)
    WHERE holder.sid = waiter.blocking_session
)
SELECT pairs.* EXCLUDE (sql_id), child_number, sql_text AS blocking_sql
FROM pairs LEFT JOIN sql_cursors USING (instance_id, sql_id)
ORDER BY instance_id, sampled_at, wait_seconds DESC NULLS FIRST, waiting_sid, child_number
