SELECT started_at::DATE AS log_date, instance_id,
       CASE WHEN started_at::DATE < DATE '2025-03-17' THEN 'ARCHIVE' ELSE 'LIVE' END AS tier,
       count(*) AS row_count, count(*) FILTER (received_at::DATE > started_at::DATE) AS late_rows,
       sum(duration_us)::BIGINT AS total_us
FROM (SELECT DISTINCT * FROM statement_log)
GROUP BY ALL
