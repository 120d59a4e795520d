WITH fixes AS (
    SELECT DISTINCT ON (icao24, time_position) *
    FROM states
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND on_map
    ORDER BY snapshot_id, state_pos
),
steps AS (
    SELECT
        *,
        lag(time_position) OVER track AS previous_time,
        lag(longitude) OVER track AS from_lon,
        lag(latitude) OVER track AS from_lat
    FROM fixes
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
)
SELECT
    icao24,
    time_position,
    previous_time,
    2 * 6371 * asin(sqrt(
        pow(sin(radians(latitude - from_lat) / 2), 2)
        + cos(radians(from_lat)) * cos(radians(latitude))
        * pow(sin(radians(longitude - from_lon) / 2), 2)
    )) AS distance_km,
    distance_km / ((time_position::HUGEINT - previous_time) / 3600) AS implied_kmh
FROM steps
WHERE implied_kmh > 1500
