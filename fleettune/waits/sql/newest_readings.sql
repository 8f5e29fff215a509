SELECT DISTINCT * FROM wait_history QUALIFY snap_id = max(snap_id) OVER (PARTITION BY instance_id)
