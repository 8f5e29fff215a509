WITH heavy AS (
    SELECT *, {{functions/rounded_ratio | disk_reads | executions | 0.01}} AS disk_reads_per_exec
    FROM ({{statements/statement_totals}})
    WHERE disk_reads > 1000 AND executions > 10
)
SELECT instance_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY disk_reads_per_exec DESC, sql_id)::INT AS rank_no,
       sql_id, sql_text, executions, disk_reads, buffer_gets, disk_reads_per_exec,
       {{functions/rounded_ratio | buffer_gets | executions | 0.01}} AS bufgets_per_exec
FROM heavy
QUALIFY rank_no <= 20
