SELECT
    origin_country,
    count(*) FILTER (velocity_kmh < 0) AS negative_speed_rows,
    count(*) FILTER (velocity_kmh > 1500) AS overspeed_rows,
    count(*) FILTER (baro_altitude > 20000) AS over_altitude_rows
FROM processed
GROUP BY origin_country
