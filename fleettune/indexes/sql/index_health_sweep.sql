SELECT *, CASE WHEN pct_deleted > 20 THEN 'REBUILD' ELSE 'NONE' END AS action
FROM ({{indexes/index_deleted_share}})
SEMI JOIN (FROM index_catalog WHERE status = 'VALID') USING (instance_id, object_id, index_id)
