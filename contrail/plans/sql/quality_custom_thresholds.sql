SELECT
    set_name, snapshot_id, max_velocity_kmh, max_baro_altitude, min_rows,
    count(*) FILTER (is_processed) AS row_count,
    count(*) FILTER (is_processed AND velocity_kmh < 0) AS negative_speed_rows,
    count(*) FILTER (is_processed AND velocity_kmh > max_velocity_kmh) AS overspeed_rows,
    count(*) FILTER (is_processed AND baro_altitude > max_baro_altitude) AS over_altitude_rows,
    CASE
        WHEN row_count < min_rows THEN 'FAIL'
        WHEN negative_speed_rows + overspeed_rows + over_altitude_rows > 0 THEN 'WARN'
        ELSE 'PASS'
    END AS status
FROM states, (
    SELECT
        set_name,
        coalesce(max_velocity_kmh, 1500) AS max_velocity_kmh,
        coalesce(max_baro_altitude, 20000) AS max_baro_altitude,
        coalesce(min_rows, 1) AS min_rows
    FROM threshold_sets
)
GROUP BY set_name, snapshot_id, max_velocity_kmh, max_baro_altitude, min_rows
