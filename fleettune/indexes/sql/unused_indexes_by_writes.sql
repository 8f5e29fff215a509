SELECT instance_id, object_id, index_id, export_id, table_name, index_name, index_type,
       user_seeks, user_scans, user_lookups, user_updates, last_user_seek, last_user_scan
FROM index_catalog LEFT JOIN (FROM ({{sources/usage_lines}}) WHERE is_latest) USING (instance_id, object_id, index_id)
WHERE table_name IN ('Employees', 'Orders', 'OrderDetails') AND index_type <> 'HEAP'
  AND (user_seeks <> 0 OR user_scans <> 0 OR user_lookups <> 0) IS NOT TRUE
ORDER BY instance_id, coalesce(user_updates, 0) DESC, object_id, index_id, export_id
