SELECT snapshot_id FROM responses GROUP BY snapshot_id HAVING sum(state_count) = 0
