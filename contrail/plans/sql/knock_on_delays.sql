WITH RECURSIVE rotations AS MATERIALIZED (
    SELECT
        leg_id,
        departure_delay,
        CASE
            WHEN lag(arrival_delay) OVER aircraft >= 15
                AND epoch_us(sched_departure) - epoch_us(lag(sched_arrival) OVER aircraft)
                    BETWEEN 0 AND 180 * 6e7
            THEN lag(leg_id) OVER aircraft
        END AS parent
    FROM legs
    WHERE icao24 IS NOT NULL AND sched_departure IS NOT NULL AND NOT cancelled
    WINDOW aircraft AS (PARTITION BY icao24 ORDER BY sched_departure, leg_id)
),
chains AS (
    SELECT leg_id, departure_delay, leg_id AS root_leg_id, 0 AS depth
    FROM rotations
    WHERE (parent IS NOT NULL AND departure_delay >= 15) IS NOT TRUE
    UNION ALL
    SELECT r.leg_id, r.departure_delay, root_leg_id, depth + 1
    FROM chains c JOIN rotations r ON r.parent = c.leg_id AND r.departure_delay >= 15
)
SELECT * FROM chains WHERE departure_delay >= 15
