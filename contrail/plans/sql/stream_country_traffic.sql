SELECT window_start, origin_country, count(*) AS flight_count, avg(known_kmh) AS avg_velocity
FROM (
    SELECT *, last_contact - (last_contact % 1800 + 1800) % 1800 - unnest([0, 1800]) AS window_start
    FROM processed
    WHERE last_contact IS NOT NULL
)
GROUP BY window_start, origin_country
