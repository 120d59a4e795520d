WITH fixes AS (
    SELECT DISTINCT ON (icao24, time_position) *
    FROM states
    WHERE icao24 IS NOT NULL AND time_position IS NOT NULL AND on_map
    ORDER BY snapshot_id, state_pos
),
pairs AS (
    SELECT
        icao24,
        lag(time_position) OVER track AS t0, time_position AS t1,
        lag(longitude) OVER track AS x0, longitude AS x1,
        lag(latitude) OVER track AS y0, latitude AS y1,
        lag(known_altitude) OVER track AS z0, known_altitude AS z1
    FROM fixes
    WINDOW track AS (PARTITION BY icao24 ORDER BY time_position)
),
steps AS (
    SELECT * FROM pairs
    WHERE t1::HUGEINT - t0 <= 1800 AND 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(y1 - y0) / 2), 2)
        + cos(radians(y0)) * cos(radians(y1)) * pow(sin(radians(x1 - x0) / 2), 2)
    ))) / ((t1::HUGEINT - t0) / 3600) <= 1500
),
ticks AS (
    SELECT *, (grid_time - t0) / (t1 - t0) AS part
    FROM (SELECT *, t0 - t0 % 300 + 300 * unnest(range(8)) AS grid_time FROM steps)
    WHERE grid_time BETWEEN t0 AND t1
),
unwrapped AS (
    SELECT *, x0 + part * (x1 - x0 - 360 * floor((x1 - x0 + 180) / 360)) AS x FROM ticks
)
SELECT DISTINCT
    icao24,
    grid_time,
    CASE part WHEN 0 THEN x0 WHEN 1 THEN x1 ELSE x - 360 * floor((x + 180) / 360) END AS longitude,
    CASE part WHEN 1 THEN y1 ELSE y0 + part * (y1 - y0) END AS latitude,
    CASE part WHEN 0 THEN z0 WHEN 1 THEN z1 ELSE z0 + part * (z1 - z0) END AS baro_altitude,
    part IN (0, 1) AS observed
FROM unwrapped
