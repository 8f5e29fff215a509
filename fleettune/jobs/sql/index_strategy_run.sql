WITH fragmented AS (
    SELECT DISTINCT instance_id, object_id, index_id, true AS is_due
    FROM ({{indexes/index_fragmentation}})
    WHERE action = 'REBUILD'
), suggested AS (
    SELECT instance_id, object_id, count(DISTINCT doc ->> 'index_handle') AS handles
    FROM ({{sources/good_lines}})
    WHERE view_name = 'missing_details' AND is_latest
    GROUP BY ALL
)
SELECT instance_id, object_id, t.schema_name, t.table_name, count(index_id) AS index_count,
       count(*) FILTER (i.idx_scan = 0) AS unused_count,
       coalesce(sum(size_bytes) FILTER (i.idx_scan = 0), 0)::BIGINT AS unused_bytes,
       count(is_due) AS rebuild_count, coalesce(handles, 0) AS missing_count,
       coalesce(seq_scan > 50, false) AS scan_heavy
FROM table_catalog t
LEFT JOIN (FROM index_catalog WHERE index_type <> 'HEAP') i USING (instance_id, object_id)
LEFT JOIN fragmented USING (instance_id, object_id, index_id)
LEFT JOIN suggested USING (instance_id, object_id)
GROUP BY ALL
