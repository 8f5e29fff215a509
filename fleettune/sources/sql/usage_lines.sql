SELECT export_id, instance_id, object_id, index_id, captured_at, is_latest,
       {{sources/integer_field | user_seeks}}, {{sources/integer_field | user_scans}},
       {{sources/integer_field | user_lookups}}, {{sources/integer_field | user_updates}},
       doc ->> 'last_user_seek' AS last_user_seek, doc ->> 'last_user_scan' AS last_user_scan
FROM ({{sources/good_lines}})
WHERE view_name = 'index_usage' AND (doc ->> 'database_id') = '1'
