SELECT
    strptime(snapshot_id[1:8], '%Y%m%d')::DATE AS day,
    count(DISTINCT snapshot_id) AS snapshots,
    count(*) AS row_count,
    count(*) FILTER (is_legacy) AS legacy_rows,
    count(DISTINCT icao24) AS aircraft
FROM (
    SELECT snapshot_id, state_pos, icao24, false AS is_legacy FROM raw_states
    UNION
    SELECT snapshot_id, state_pos, icao24, true FROM legacy ANTI JOIN raw_states USING (snapshot_id)
)
GROUP BY day
