WITH volumes AS (
    SELECT
        date_trunc('month', flight_date) AS start, month, origin, destination,
        count(*) AS scheduled_legs, count(*) FILTER (NOT cancelled) AS flown_legs
    FROM legs
    WHERE origin IS NOT NULL AND destination IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT
    v.* EXCLUDE (start),
    CASE WHEN v.start > (SELECT min(start) FROM volumes)
        THEN v.flown_legs - coalesce(earlier.flown_legs, 0)
    END AS flown_change
FROM volumes v
LEFT JOIN volumes earlier
    ON earlier.origin = v.origin AND earlier.destination = v.destination
    AND earlier.start + INTERVAL 1 MONTH = v.start
