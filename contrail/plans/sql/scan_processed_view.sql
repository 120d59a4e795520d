SELECT snapshot_id, row_count FROM graded WHERE row_count > 0
