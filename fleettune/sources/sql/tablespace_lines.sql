SELECT instance_id, captured_at, view_name, doc ->> 'tablespace_name' AS tablespace_name,
       {{sources/integer_field | bytes}}
FROM ({{sources/good_lines}})
WHERE view_name IN ('data_files', 'free_space')
