SELECT pair_name,
       (SELECT count(*) FROM slow WHERE pair = pair_name) AS before_rows,
       (SELECT count(*) FROM fast WHERE pair = pair_name) AS after_rows,
       (SELECT count(*) FROM (FROM slow EXCEPT ALL FROM fast) WHERE pair = pair_name) AS only_before,
       (SELECT count(*) FROM (FROM fast EXCEPT ALL FROM slow) WHERE pair = pair_name) AS only_after
FROM pairs
