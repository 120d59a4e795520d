SELECT
    origin_country,
    count(*) AS speed_rows,
    quantile_cont(known_kmh, 0.05) AS p05,
    quantile_cont(known_kmh, 0.5) AS median,
    quantile_cont(known_kmh, 0.95) AS p95,
    stddev_samp(known_kmh) AS stddev_kmh,
    nullif(corr(known_kmh, known_altitude), 'NaN') AS corr_speed_altitude
FROM processed
WHERE known_kmh IS NOT NULL
GROUP BY origin_country
HAVING count(*) > 30
