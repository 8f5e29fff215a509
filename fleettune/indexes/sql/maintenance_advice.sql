SELECT instance_id, object_id, index_id, table_name, i.index_name, fragmentation_pct, pct_deleted,
       CASE WHEN fragmentation_pct > 30 OR pct_deleted > 20 THEN 'REBUILD'
            WHEN fragmentation_pct >= 5 THEN 'REORGANIZE' ELSE 'NONE' END AS action
FROM index_catalog i
LEFT JOIN ({{indexes/index_deleted_share}}) USING (instance_id, object_id, index_id)
LEFT JOIN (
    SELECT instance_id, object_id, index_id, max(fragmentation_pct) AS fragmentation_pct
    FROM ({{indexes/index_fragmentation}})
    GROUP BY ALL
) USING (instance_id, object_id, index_id)
WHERE index_type <> 'HEAP'
