WITH placed AS (
    SELECT
        *,
        if(longitude = 180, -180, floor(longitude))::INT AS cell_lon,
        least(floor(latitude), 89)::INT AS cell_lat,
        count(*) OVER (PARTITION BY cell_lon, cell_lat, origin_country) AS country_rows
    FROM processed
    WHERE on_map
)
SELECT
    cell_lon,
    cell_lat,
    count(*) AS flight_count,
    count(DISTINCT icao24) AS aircraft,
    avg(known_altitude) AS avg_altitude,
    first(origin_country ORDER BY country_rows DESC, origin_country) AS top_country
FROM placed
GROUP BY cell_lon, cell_lat
