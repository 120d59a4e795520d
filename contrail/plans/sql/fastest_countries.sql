SELECT origin_country, avg_velocity
FROM countries
WHERE speed_rows > 30
ORDER BY avg_velocity DESC, origin_country
LIMIT 10
