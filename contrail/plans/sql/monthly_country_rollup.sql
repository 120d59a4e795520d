WITH levels AS (
    SELECT
        ['country', 'month', NULL, 'total'][grouping(month, origin_country) + 1] AS level,
        month,
        origin_country,
        count(*) AS flight_count,
        count(DISTINCT icao24) AS aircraft,
        avg(known_kmh) AS avg_velocity
    FROM processed
    GROUP BY ROLLUP (month, origin_country)
)
SELECT part.*, coalesce(part.flight_count / whole.flight_count, 1) AS share
FROM levels part
LEFT JOIN levels whole
    ON part.level = 'country' AND whole.level = 'month' AND whole.month = part.month
    OR part.level = 'month' AND whole.level = 'total' 
