SELECT
    snapshot_id,
    min_rows,
    if(row_count < min_rows, 'FAIL', status) AS status,
    row_count AS stored_rows,
    if(row_count < min_rows, 0, row_count) AS published_rows
FROM graded, (SELECT greatest(1, ceil(avg(row_count) / 2))::BIGINT AS min_rows FROM graded)
