SELECT 'snapshot_id=' || snapshot_id AS folder, row_count FROM graded WHERE row_count > 0
