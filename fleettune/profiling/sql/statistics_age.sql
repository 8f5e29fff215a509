SELECT instance_id, object_id, schema_name, table_name, num_rows, blocks, last_analyzed,
       ({{functions/rounded_ratio | micros | 86400000000 | 1}})::BIGINT AS days_since_analyzed, stale_stats
FROM (SELECT *, epoch_us(TIMESTAMP '2025-04-01') - epoch_us(last_analyzed) AS micros FROM table_catalog)
ORDER BY instance_id, days_since_analyzed DESC NULLS FIRST, object_id
