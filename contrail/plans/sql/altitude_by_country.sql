SELECT origin_country, avg_altitude
FROM countries
WHERE avg_altitude IS NOT NULL
ORDER BY avg_altitude DESC, origin_country
LIMIT 15
