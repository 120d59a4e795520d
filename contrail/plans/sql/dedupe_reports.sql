SELECT
    snapshot_id, state_pos, icao24, last_contact, longitude, latitude, callsign,
    count(*) OVER report AS copies,
    max(snapshot_id) OVER report AS last_snapshot_id
FROM raw_states
WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
WINDOW report AS (PARTITION BY icao24, last_contact, longitude, latitude)
QUALIFY row_number() OVER (report ORDER BY snapshot_id, state_pos) = 1
