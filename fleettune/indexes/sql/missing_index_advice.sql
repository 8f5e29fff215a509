WITH lines AS ({{sources/good_lines}}), links AS (
    SELECT instance_id, captured_at, try_cast(doc ->> 'index_group_handle' AS BIGINT) AS group_handle,
           {{sources/integer_field | index_handle}}
    FROM lines WHERE view_name = 'missing_groups'
), stats AS (
    SELECT instance_id, captured_at, export_id AS stats_id, {{sources/integer_field | group_handle}},
           {{sources/integer_field | user_seeks}}, {{sources/integer_field | user_scans}},
           try_cast(doc ->> 'avg_total_user_cost' AS DOUBLE) AS cost,
           try_cast(doc ->> 'avg_user_impact' AS DOUBLE) AS avg_user_impact,
           round(cost * avg_user_impact * (user_seeks + user_scans)) AS improvement_measure
    FROM lines WHERE view_name = 'missing_stats'
), details AS (
    SELECT instance_id, captured_at, object_id, export_id AS details_id, {{sources/integer_field | index_handle}},
           doc ->> 'statement' AS target, doc ->> 'equality_columns' AS equality_columns,
           doc ->> 'inequality_columns' AS inequality_columns, doc ->> 'included_columns' AS included_columns
    FROM lines WHERE view_name = 'missing_details'
)
SELECT instance_id, captured_at,
       row_number() OVER (PARTITION BY instance_id, captured_at
                          ORDER BY improvement_measure DESC NULLS LAST, index_handle, stats_id, details_id)::INT
           AS rank_no,
       index_handle, improvement_measure, user_seeks, user_scans, avg_user_impact, target AS table_name,
       equality_columns, inequality_columns, included_columns,
       printf('CREATE INDEX [IX_%s_missing_%d] ON %s (%s)%s', t.table_name, index_handle, target,
              concat_ws(',', equality_columns, inequality_columns),
              coalesce(printf(' INCLUDE (%s)', included_columns), '')) AS create_index_statement
FROM links
JOIN stats USING (instance_id, captured_at, group_handle)
JOIN details USING (instance_id, captured_at, index_handle)
LEFT JOIN table_catalog t USING (instance_id, object_id)
QUALIFY rank_no <= 20
