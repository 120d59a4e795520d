SELECT
    snapshot_id, state_pos, icao24, callsign, origin_country, last_contact,
    longitude, latitude, baro_altitude, velocity_kmh
FROM distinct_states
WHERE is_processed
