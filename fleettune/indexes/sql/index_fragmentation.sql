SELECT instance_id, object_id, index_id, partition_number, table_name, index_name, index_type_desc,
       avg_fragmentation_in_percent::VARCHAR::DECIMAL(38, 2) AS fragmentation_pct, page_count,
       CASE WHEN fragmentation_pct > 30 THEN 'REBUILD' WHEN fragmentation_pct >= 5 THEN 'REORGANIZE' ELSE 'NONE' END
           AS action
FROM (SELECT *, unnest(index_physical, recursive := true) FROM index_catalog)
WHERE page_count > 100
ORDER BY instance_id, fragmentation_pct DESC NULLS LAST, object_id, index_id, partition_number
