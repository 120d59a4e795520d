SELECT * FROM raw_states WHERE snapshot_id = (SELECT max(snapshot_id) FROM raw_states)
