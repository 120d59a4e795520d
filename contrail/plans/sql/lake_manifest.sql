SELECT
    'processed_flights_raw_' || snapshot_id || '.parquet' AS name,
    1 AS version,
    if(row_count < min_rows, 'retained', 'current') AS state
FROM graded, (SELECT greatest(1, ceil(avg(row_count) / 2))::BIGINT AS min_rows FROM graded)
WHERE row_count > 0
