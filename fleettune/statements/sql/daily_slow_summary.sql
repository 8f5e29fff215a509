SELECT instance_id, started_at::DATE AS log_date, schema_name, digest_text, count(*) AS slow_count,
       count(*) FILTER (NOT used_index) AS no_index_count, sum(duration_us)::BIGINT AS total_us,
       max(duration_us) AS max_us, sum(rows_examined)::BIGINT AS rows_examined
FROM (SELECT DISTINCT * FROM statement_log)
WHERE duration_us > 1000000 OR NOT used_index
GROUP BY ALL
