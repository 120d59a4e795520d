SELECT
    icao24,
    count(*) AS shared_snapshots,
    max(callsigns) AS most_callsigns,
    min(snapshot_id) AS first_snapshot,
    max(snapshot_id) AS last_snapshot
FROM (
    SELECT icao24, snapshot_id, count(DISTINCT tidy_callsign) AS callsigns FROM states GROUP BY ALL
)
WHERE icao24 IS NOT NULL AND callsigns > 1
GROUP BY icao24
