WITH top_events AS (
    SELECT instance_id, first(event_name ORDER BY time_waited_micro DESC, event_name) AS top_event
    FROM ({{waits/newest_readings}})
    WHERE wait_class <> 'Idle' AND time_waited_micro IS NOT NULL
    GROUP BY ALL
), sessions AS (
    SELECT instance_id,
           count(*) FILTER (status = 'ACTIVE' AND username IS NOT NULL AND wait_class <> 'Idle') AS waiting,
           count(*) FILTER (is_held) AS blocked, max(seconds_in_wait) FILTER (is_held) AS longest_block_seconds
    FROM (SELECT DISTINCT * FROM session_samples)
    LEFT JOIN (SELECT DISTINCT instance_id, sampled_at, sid AS blocking_session, true AS is_held FROM session_samples)
        USING (instance_id, sampled_at, blocking_session)
    GROUP BY ALL
), busiest_files AS (
    SELECT instance_id, first(file_no ORDER BY readtim DESC, file_no) AS busiest_file_no
    FROM (
        SELECT instance_id, {{sources/integer_field | file_no}}, {{sources/integer_field | readtim}}
        FROM ({{sources/good_lines}})
        WHERE view_name = 'file_stats'
    )
    WHERE readtim IS NOT NULL
    GROUP BY ALL
)
SELECT instance_id, top_event, coalesce(waiting, 0) AS waiting_samples, coalesce(blocked, 0) AS blocked_samples,
       longest_block_seconds, busiest_file_no
FROM (SELECT instance_id FROM wait_history UNION SELECT instance_id FROM session_samples)
LEFT JOIN top_events USING (instance_id)
LEFT JOIN sessions USING (instance_id)
LEFT JOIN busiest_files USING (instance_id)
