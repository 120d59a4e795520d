SELECT airport_code, day, count(*) AS reports, count(DISTINCT icao24) AS aircraft
FROM (
    SELECT DISTINCT ON (snapshot_id, state_pos)
        icao24, day, airport_code,
        2 * 6371 * asin(sqrt(
            pow(sin(radians(a.latitude - s.latitude) / 2), 2)
            + cos(radians(s.latitude)) * cos(radians(a.latitude))
            * pow(sin(radians(a.longitude - s.longitude) / 2), 2)
        )) AS distance_km
    FROM distinct_states s, airports a
    WHERE on_ground AND on_map
        AND a.longitude BETWEEN -180 AND 180 AND a.latitude BETWEEN -90 AND 90
        AND CASE WHEN abs(s.latitude - a.latitude) < 1 THEN distance_km <= 10 END
    ORDER BY distance_km, airport_code
)
GROUP BY airport_code, day
