WITH patterns AS (
    SELECT instance_id, digest_text AS query_pattern, count(*) AS executions,
           {{functions/rounded_ratio | sum(duration_us) | 1000 * count(duration_us) | 0.001}} AS avg_ms,
           max(duration_us)::DECIMAL(35, 0) * 0.001 AS max_ms,
           sum(rows_examined)::BIGINT AS rows_examined, sum(rows_sent)::BIGINT AS rows_returned
    FROM (SELECT DISTINCT * FROM statement_log)
    WHERE schema_name = 'companydb'
    GROUP BY instance_id, digest_text
)
SELECT instance_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY avg_ms DESC NULLS LAST, query_pattern NULLS LAST)::INT
           AS rank_no,
       * EXCLUDE (instance_id)
FROM patterns
QUALIFY rank_no <= 10
