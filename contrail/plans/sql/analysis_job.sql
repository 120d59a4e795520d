SELECT
    'top_countries' AS report,
    row_number() OVER (ORDER BY flight_count DESC, origin_country)::INT AS position,
    origin_country, flight_count AS row_count, avg_velocity AS metric
FROM countries QUALIFY position <= 20
UNION ALL
SELECT 'speed_distribution', row_number() OVER (ORDER BY bin)::INT, NULL, count(*), bin
FROM (SELECT round(velocity_kmh, -1) + 0.0 AS bin FROM processed) WHERE bin IS NOT NULL GROUP BY bin
UNION ALL
SELECT
    'avg_altitude', row_number() OVER (ORDER BY avg_altitude DESC, origin_country)::INT AS position,
    origin_country, NULL, avg_altitude
FROM countries WHERE avg_altitude IS NOT NULL QUALIFY position <= 15
UNION ALL
SELECT
    'fastest_countries',
    row_number() OVER (ORDER BY avg_velocity DESC, origin_country)::INT AS position,
    origin_country, NULL, avg_velocity
FROM countries WHERE speed_rows > 30 QUALIFY position <= 10
UNION ALL
SELECT 'correlation', 1, NULL, NULL, (SELECT corr_speed_altitude FROM speed_altitude)
