WITH timed AS (
    SELECT *, {{functions/rounded_ratio | elapsed | 1000000 * executions::HUGEINT | 0.01}} AS avg_elapsed_secs
    FROM ({{statements/statement_totals}})
    WHERE executions > 5
)
SELECT instance_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY avg_elapsed_secs DESC, sql_id)::INT AS rank_no, sql_id,
       {{functions/rounded_ratio | elapsed | 1000000 | 0.01}} AS elapsed_secs,
       executions, avg_elapsed_secs, disk_reads, buffer_gets,
       ({{functions/rounded_ratio | buffer_gets | executions | 1}})::BIGINT AS bufgets_per_exec,
       left(sql_text, 100) AS sql_text
FROM timed
QUALIFY rank_no <= 10
