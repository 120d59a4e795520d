SELECT p.*, status
FROM processed_rows p JOIN graded USING (snapshot_id)
WHERE snapshot_id = (SELECT max(snapshot_id) FROM raw_states)
