SELECT
    day,
    count(*) AS row_count,
    count(*) - count(longitude) AS null_longitude,
    count(*) - count(latitude) AS null_latitude,
    count(*) - count(origin_country) AS null_origin_country,
    count(*) FILTER (velocity_kmh < 0) AS negative_speed_rows,
    count(*) FILTER (velocity_kmh > 1500) AS overspeed_rows,
    count(*) FILTER (baro_altitude > 20000) AS over_altitude_rows,
    if(bool_or(is_anomaly), 'WARN', 'PASS') AS status
FROM states
GROUP BY day
