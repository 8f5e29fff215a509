SELECT instance_id, sql_id, sum(executions)::BIGINT AS executions, sum(elapsed_time) AS elapsed,
       sum(disk_reads)::BIGINT AS disk_reads, sum(buffer_gets)::BIGINT AS buffer_gets, min(sql_text) AS sql_text
FROM sql_cursors
GROUP BY ALL
