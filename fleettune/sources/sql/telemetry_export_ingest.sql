SELECT export_id, instance_id, captured_at, view_name, outcome FROM ({{sources/judged_lines}})
