SELECT *, avg(aircraft) OVER (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING) AS aircraft_7d_mean
FROM (
    SELECT
        day,
        count(*) AS flight_count,
        count(DISTINCT icao24) AS aircraft,
        count(DISTINCT icao24) FILTER (NOT on_ground) AS airborne_aircraft,
        count(DISTINCT icao24) FILTER (day = first_day) AS new_aircraft
    FROM (SELECT *, min(day) OVER (PARTITION BY icao24) AS first_day FROM processed)
    GROUP BY day
)
