SELECT instance_id, object_id, index_id, index_name, index_structure.*,
       {{functions/rounded_ratio | 100 * index_structure.del_lf_rows | leaves | 0.01}} AS pct_deleted
FROM (SELECT *, {{functions/one_if_zero | index_structure.lf_rows}} AS leaves FROM index_catalog)
WHERE index_structure IS NOT NULL
