SELECT
    sensor_id,
    count(*) AS reports,
    count(*) FILTER (receivers = 1) AS sole_reports,
    count(DISTINCT icao24) AS aircraft,
    count(DISTINCT day) AS active_days
FROM (
    SELECT *, list_unique(sensors) AS receivers, unnest(list_distinct(sensors)) AS sensor_id
    FROM distinct_states
)
GROUP BY sensor_id
