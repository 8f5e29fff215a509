WITH totals AS (
    SELECT instance_id, object_id, index_id, captured_at,
           sum(coalesce(user_seeks, 0) + coalesce(user_scans, 0) + coalesce(user_lookups, 0))::BIGINT AS reads,
           sum(coalesce(user_updates, 0))::BIGINT AS updates
    FROM ({{sources/usage_lines}})
    GROUP BY ALL
), steps AS (
    SELECT new.*, old.captured_at AS previous_captured_at,
           new.reads < old.reads OR new.updates < old.updates AS was_reset,
           CASE WHEN was_reset THEN new.reads ELSE new.reads - old.reads END AS reads_gained,
           CASE WHEN was_reset THEN new.updates ELSE new.updates - old.updates END AS updates_gained
    FROM totals new JOIN totals old USING (instance_id, object_id, index_id)
    WHERE old.captured_at < new.captured_at
    QUALIFY old.captured_at = max(old.captured_at) OVER (PARTITION BY instance_id, object_id, index_id, new.captured_at)
)
SELECT instance_id, object_id, index_id, captured_at, index_name, previous_captured_at, reads_gained,
       updates_gained, was_reset,
       reads_gained = 0 AND updates_gained > 0 AND NOT is_unique AND NOT is_primary_key AND index_type <> 'HEAP'
           AS drop_candidate
FROM steps JOIN index_catalog USING (instance_id, object_id, index_id)
