WITH movements AS (
    SELECT
        snapshot_id, state_pos, day, on_ground AS landed,
        if(on_ground, longitude, lag(longitude) OVER track) AS lon,
        if(on_ground, latitude, lag(latitude) OVER track) AS lat
    FROM distinct_states
    WHERE on_map AND icao24 IS NOT NULL AND tidy_callsign IS NOT NULL
        AND time_position IS NOT NULL AND on_ground IS NOT NULL
    WINDOW track AS (
        PARTITION BY icao24, tidy_callsign ORDER BY time_position, snapshot_id, state_pos
    )
    QUALIFY on_ground <> lag(on_ground) OVER track
        AND time_position::HUGEINT - lag(time_position) OVER track <= 1800
)
SELECT
    airport_code,
    day,
    count(*) FILTER (NOT landed) AS take_offs,
    count(*) FILTER (landed) AS landings
FROM (
    SELECT DISTINCT ON (snapshot_id, state_pos)
        day, landed, airport_code,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(latitude - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lon) / 2), 2)
        )) AS distance_km
    FROM movements, airports
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
        AND CASE WHEN abs(lat - latitude) < 1 THEN distance_km <= 10 END
    ORDER BY distance_km, airport_code
)
GROUP BY airport_code, day
