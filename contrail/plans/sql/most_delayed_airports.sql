SELECT
    origin AS airport_code,
    airport_name,
    count(*) AS departures,
    avg(departure_delay) AS avg_departure_delay
FROM legs LEFT JOIN airports ON airports.airport_code = origin
WHERE origin IS NOT NULL AND departure_delay IS NOT NULL
GROUP BY origin, airport_name
HAVING count(*) > 30
ORDER BY avg_departure_delay DESC, origin
LIMIT 10
