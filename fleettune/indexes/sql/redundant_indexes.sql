WITH shapes AS (
    SELECT instance_id, object_id, index_id, table_name, index_name, size_bytes, index_type,
           is_unique OR is_primary_key AS protected,
           string_agg(column_id || ' ' || coalesce(hex(descend), '-') || ';', '' ORDER BY key_ordinal, column_id)
               FILTER (key_ordinal > 0) AS keys,
           list(column_id) AS stored
    FROM ({{indexes/index_entries}})
    WHERE status = 'VALID' AND index_type IN ('CLUSTERED', 'NONCLUSTERED')
    GROUP BY ALL
)
SELECT instance_id, object_id, a.index_id, a.table_name, a.index_name, a.size_bytes,
       min(b.index_id) AS covered_by_index_id
FROM shapes a JOIN shapes b USING (instance_id, object_id)
WHERE a.index_type = 'NONCLUSTERED' AND NOT a.protected AND a.index_id <> b.index_id
  AND starts_with(b.keys, a.keys) AND list_has_all(b.stored, a.stored)
  AND (NOT (a.keys = b.keys AND list_has_all(a.stored, b.stored)) OR b.protected OR b.index_id < a.index_id)
GROUP BY ALL
