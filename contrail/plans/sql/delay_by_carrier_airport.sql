SELECT
    carrier,
    origin,
    count(*) AS legs,
    avg(departure_delay) AS avg_departure_delay,
    avg(arrival_delay) AS avg_arrival_delay,
    any_value(overall) AS carrier_avg_arrival_delay
FROM (SELECT *, avg(arrival_delay) OVER (PARTITION BY carrier) AS overall FROM legs)
WHERE carrier IS NOT NULL AND origin IS NOT NULL
GROUP BY carrier, origin
