WITH points AS (
    SELECT
        *,
        (time_position::HUGEINT - lag(time_position) OVER track <= 1800) IS NOT TRUE AS starts,
        row_number() OVER track AS place,
        lag(longitude) OVER track AS from_lon,
        lag(latitude) OVER track AS from_lat
    FROM distinct_states
    WHERE NOT on_ground AND on_map
        AND icao24 IS NOT NULL AND time_position IS NOT NULL AND tidy_callsign IS NOT NULL
    WINDOW track AS (
        PARTITION BY icao24, tidy_callsign ORDER BY time_position, snapshot_id, state_pos
    )
)
SELECT
    icao24,
    tidy_callsign AS callsign,
    min(time_position) AS start_time,
    max(time_position) AS end_time,
    count(*) AS reports,
    sum(if(starts, 0, 2 * 6371 * asin(sqrt(
        pow(sin(radians(latitude - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(latitude))
        * pow(sin(radians(longitude - from_lon) / 2), 2)
    )))) AS distance_km,
    max(known_altitude) AS max_altitude
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY icao24, tidy_callsign ORDER BY place) AS segment
    FROM points
)
GROUP BY icao24, tidy_callsign, segment
