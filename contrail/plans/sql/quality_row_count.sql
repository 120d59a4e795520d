SELECT snapshot_id, raw_rows, row_count FROM graded
