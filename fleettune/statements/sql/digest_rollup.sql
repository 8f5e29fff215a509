SELECT instance_id, schema_name, digest_text, count(*) AS count_star, avg(duration_us) AS avg_us,
       max(duration_us) AS max_us, sum(rows_examined)::BIGINT AS sum_rows_examined,
       sum(rows_sent)::BIGINT AS sum_rows_sent, min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT DISTINCT * FROM statement_log)
GROUP BY ALL
