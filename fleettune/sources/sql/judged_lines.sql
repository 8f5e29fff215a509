WITH fields(view_name, kind, required, names) AS (VALUES
    ('index_usage', 'integer', true, ['database_id']),
    ('index_usage', 'integer', false, ['user_seeks', 'user_scans', 'user_lookups', 'user_updates']),
    ('index_usage', 'string', false, ['last_user_seek', 'last_user_scan']),
    ('missing_details', 'integer', true, ['index_handle']),
    ('missing_details', 'string', false, ['statement', 'equality_columns', 'inequality_columns', 'included_columns']),
    ('missing_groups', 'integer', true, ['index_group_handle', 'index_handle']),
    ('missing_stats', 'integer', true, ['group_handle']),
    ('missing_stats', 'integer', false, ['user_seeks', 'user_scans']),
    ('missing_stats', 'number', false, ['avg_total_user_cost', 'avg_user_impact']),
    ('segments', 'string', true, ['schema_name', 'segment_name']),
    ('segments', 'integer', false, ['bytes']),
    ('data_files', 'integer', true, ['file_no']),
    ('data_files', 'string', true, ['tablespace_name']),
    ('data_files', 'string', false, ['name']),
    ('data_files', 'integer', false, ['bytes']),
    ('file_stats', 'integer', true, ['file_no']),
    ('file_stats', 'integer', false, ['phyrds', 'phywrts', 'readtim', 'writetim']),
    ('free_space', 'string', true, ['tablespace_name']),
    ('free_space', 'integer', false, ['bytes'])
), checks AS (
    SELECT lines.*, field, required, json_extract_string(doc, '$.' || field) AS text,
           CASE kind
               WHEN 'string' THEN json_type(doc, '$.' || field) = 'VARCHAR'
               WHEN 'number' THEN json_type(doc, '$.' || field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               ELSE json_type(doc, '$.' || field) IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
           END AS fits
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM view_exports) lines
    LEFT JOIN (SELECT view_name, kind, required, unnest(names) AS field FROM fields) USING (view_name)
)
SELECT export_id, instance_id, captured_at, view_name, object_id, index_id, doc,
       CASE WHEN count(field) = 0 THEN 'unknown_view'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN bool_or(required AND text IS NULL) THEN 'missing_field'
            WHEN bool_or(text IS NOT NULL AND NOT fits) THEN 'wrong_type'
            ELSE 'loaded' END AS outcome
FROM checks
GROUP BY export_id, instance_id, captured_at, view_name, object_id, index_id, doc
