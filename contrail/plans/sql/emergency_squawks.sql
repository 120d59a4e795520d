WITH reports AS (
    SELECT
        *,
        (
            squawk = lag(squawk) OVER track
            AND last_contact::HUGEINT - lag(last_contact) OVER track <= 1800
        ) IS NOT TRUE AS starts,
        row_number() OVER track AS place
    FROM distinct_states
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL AND squawk IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact, snapshot_id, state_pos)
)
SELECT
    first(snapshot_id ORDER BY place) AS snapshot_id,
    first(state_pos ORDER BY place) AS state_pos,
    icao24,
    first(callsign ORDER BY place) AS callsign,
    squawk,
    min(last_contact) AS start_time,
    max(last_contact) AS end_time,
    count(*) AS reports
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY icao24 ORDER BY place) AS episode FROM reports)
WHERE squawk IN ('7500', '7600', '7700')
GROUP BY icao24, squawk, episode
