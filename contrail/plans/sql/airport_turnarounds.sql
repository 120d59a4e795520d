SELECT
    origin AS airport_code,
    count(*) AS turnarounds,
    avg(scheduled) AS avg_scheduled_minutes,
    avg(actual) AS avg_actual_minutes,
    count(*) FILTER (inbound_delay >= 15) AS late_arrivals,
    count(*) FILTER (inbound_delay >= 15 AND departure_delay < 15) AS recovered
FROM (
    SELECT
        origin,
        departure_delay,
        lag(destination) OVER aircraft AS came_to,
        lag(arrival_delay) OVER aircraft AS inbound_delay,
        (epoch_us(sched_departure) - epoch_us(lag(sched_arrival) OVER aircraft)) / 6e7 AS scheduled,
        (epoch_us(actual_departure) - epoch_us(lag(actual_arrival) OVER aircraft)) / 6e7 AS actual
    FROM legs
    WHERE icao24 IS NOT NULL AND sched_departure IS NOT NULL AND NOT cancelled
    WINDOW aircraft AS (PARTITION BY icao24 ORDER BY sched_departure, leg_id)
)
WHERE came_to = origin AND scheduled BETWEEN 0 AND 180
    AND inbound_delay IS NOT NULL AND departure_delay IS NOT NULL
GROUP BY origin
