SELECT snapshot_id, status FROM graded
