WITH lines AS ({{sources/good_lines}}), stats AS (
    SELECT instance_id, captured_at, export_id, {{sources/integer_field | file_no}},
           {{sources/integer_field | phyrds}}, {{sources/integer_field | phywrts}},
           {{sources/integer_field | readtim}}, {{sources/integer_field | writetim}},
           {{functions/one_if_zero | phyrds}} AS reads, {{functions/one_if_zero | phywrts}} AS writes
    FROM lines WHERE view_name = 'file_stats'
), files AS (
    SELECT instance_id, captured_at, {{sources/integer_field | file_no}}, doc ->> 'name' AS name
    FROM lines WHERE view_name = 'data_files'
)
SELECT instance_id, captured_at, file_no, name, phyrds, phywrts, readtim, writetim,
       {{functions/rounded_ratio | readtim | reads | 0.01}} AS avg_read_cs,
       {{functions/rounded_ratio | writetim | writes | 0.01}} AS avg_write_cs,
       {{functions/rounded_ratio | 10 * readtim | reads | 0.01}} AS avg_read_ms,
       {{functions/rounded_ratio | 10 * writetim | writes | 0.01}} AS avg_write_ms
FROM stats JOIN files USING (instance_id, captured_at, file_no)
ORDER BY instance_id, captured_at, readtim DESC NULLS FIRST, export_id, name NULLS FIRST
