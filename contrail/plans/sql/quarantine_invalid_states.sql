SELECT
    snapshot_id, state_pos, icao24, longitude, latitude, baro_altitude, velocity_kmh,
    concat_ws(
        ',',
        CASE WHEN velocity_kmh < 0 THEN 'negative_speed' END,
        CASE WHEN velocity_kmh > 1500 THEN 'overspeed' END,
        CASE WHEN baro_altitude > 20000 THEN 'over_altitude' END,
        CASE WHEN NOT on_map THEN 'off_map' END
    ) AS reasons
FROM processed
WHERE is_anomaly OR NOT on_map
