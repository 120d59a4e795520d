WITH ranked AS (
    SELECT
        day,
        origin_country,
        row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, origin_country)::INT
            AS country_rank,
        count(*) AS flight_count,
        avg(known_kmh) AS avg_velocity,
        dense_rank() OVER (ORDER BY day) AS day_number
    FROM processed
    GROUP BY day, origin_country
)
SELECT today.* EXCLUDE (day_number), earlier.country_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier
    ON earlier.origin_country = today.origin_country AND earlier.day_number = today.day_number - 1
WHERE today.country_rank <= 20
