SELECT origin_country, flight_count, avg_velocity
FROM countries
ORDER BY flight_count DESC, origin_country
LIMIT 20
