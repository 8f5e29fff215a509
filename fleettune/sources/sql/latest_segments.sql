SELECT export_id, instance_id, doc ->> 'schema_name' AS schema_name, doc ->> 'segment_name' AS segment_name,
       {{sources/integer_field | bytes}}
FROM ({{sources/good_lines}})
WHERE view_name = 'segments' AND is_latest
