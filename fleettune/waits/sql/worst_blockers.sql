SELECT instance_id,
       row_number() OVER (PARTITION BY instance_id ORDER BY count(*) DESC, root_sid, root_serial_no)::INT AS rank_no,
       root_sid, root_serial_no, count(*) AS blocked_samples, max(root_waiters) AS most_waiters,
       max(depth) AS longest_chain, min(sampled_at) AS first_seen, max(sampled_at) AS last_seen,
       printf('ALTER SYSTEM KILL SESSION ''%d,%d'' IMMEDIATE', root_sid, root_serial_no) AS kill_statement
FROM ({{waits/blocking_roots}})
WHERE outcome = 'ROOT'
GROUP BY instance_id, root_sid, root_serial_no
QUALIFY rank_no <= 10
