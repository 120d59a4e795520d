WITH airborne AS MATERIALIZED (
    SELECT * FROM distinct_states
    WHERE NOT on_ground AND on_map AND icao24 IS NOT NULL AND known_altitude IS NOT NULL
)
SELECT DISTINCT ON (a.snapshot_id, a.state_pos)
    a.snapshot_id, a.state_pos, a.icao24, b.state_pos AS other_state_pos, b.icao24 AS other_icao24,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
    )) AS distance_km
FROM airborne a JOIN airborne b ON a.snapshot_id = b.snapshot_id AND a.icao24 <> b.icao24
WHERE abs(a.baro_altitude - b.baro_altitude) <= 300
    AND CASE WHEN abs(a.latitude - b.latitude) < 1 THEN distance_km <= 25 END
ORDER BY distance_km, other_state_pos
