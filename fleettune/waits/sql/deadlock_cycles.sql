SELECT instance_id, sampled_at, least_sid, count(*) FILTER (sid = ahead) AS cycle_length,
       any_value(array_to_string(visited, '>')) FILTER (sid = least_sid) AS members,
       count(*) FILTER (sid <> ahead) AS stuck_behind,
       max(seconds_in_wait) FILTER (sid = ahead) AS longest_wait_seconds
FROM (SELECT *, list_min(visited[list_position(visited, ahead):]) AS least_sid FROM ({{waits/blocker_walks}}))
WHERE loops
GROUP BY instance_id, sampled_at, least_sid
