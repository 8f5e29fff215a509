WITH days AS (
    SELECT instance_id, started_at::DATE AS log_date, schema_name, digest_text, count(*) AS slow_count,
           {{functions/rounded_ratio | sum(duration_us) | 1000 * count(duration_us) | 0.001}} AS avg_ms
    FROM ({{statements/slow_statements}})
    GROUP BY instance_id, log_date, schema_name, digest_text
)
SELECT instance_id, log_date,
       row_number() OVER (PARTITION BY instance_id, log_date
                          ORDER BY avg_ms DESC NULLS LAST, schema_name NULLS LAST, digest_text NULLS LAST)::INT
           AS rank_no,
       schema_name, digest_text, slow_count, avg_ms
FROM days
QUALIFY rank_no <= 10
