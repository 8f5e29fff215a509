SELECT *, captured_at = max(captured_at) OVER (PARTITION BY instance_id) AS is_latest
FROM ({{sources/judged_lines}})
QUALIFY outcome = 'loaded'
