SELECT snapshot_id, count(altitude) AS altitude_rows, avg(altitude) AS mean_altitude
FROM (
    SELECT
        snapshot_id,
        CASE WHEN callsign IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
            THEN known_altitude
        END AS altitude
    FROM states
)
GROUP BY snapshot_id
