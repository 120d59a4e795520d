SELECT snapshot_id, state_pos, velocity_kmh, baro_altitude
FROM processed
WHERE velocity_kmh IS NOT NULL AND baro_altitude IS NOT NULL
