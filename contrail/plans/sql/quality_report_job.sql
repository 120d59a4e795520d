SELECT
    snapshot_id, row_count,
    0::BIGINT AS null_longitude, 0::BIGINT AS null_latitude, 0::BIGINT AS null_origin_country,
    negative_speed_rows, overspeed_rows, over_altitude_rows,
    1500::DOUBLE AS max_velocity_kmh, 20000::DOUBLE AS max_baro_altitude, 1::BIGINT AS min_rows,
    status
FROM graded
