WITH captures AS (
    SELECT instance_id, tablespace_name, captured_at,
           coalesce(sum(bytes) FILTER (view_name = 'free_space'), 0)::BIGINT AS free,
           (coalesce(sum(bytes) FILTER (view_name = 'data_files'), 0) - free)::BIGINT AS used
    FROM ({{sources/tablespace_lines}})
    GROUP BY instance_id, tablespace_name, captured_at
    HAVING bool_or(view_name = 'data_files')
), fits AS (
    SELECT instance_id, tablespace_name, count(*) AS capture_count, arg_max(used, captured_at) AS used_bytes,
           arg_max(free, captured_at) AS free_bytes, regr_slope(used, epoch(captured_at) / 86400) AS slope
    FROM captures
    GROUP BY ALL
)
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1 THEN 0 ELSE slope END AS growth_bytes_per_day,
       CASE WHEN slope >= 1 THEN free_bytes / slope END AS days_until_full
FROM fits
WHERE capture_count >= 3
