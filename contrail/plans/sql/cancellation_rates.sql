SELECT
    ['carrier_month', 'carrier', 'month', 'total'][grouping(carrier, month) + 1] AS level,
    carrier,
    month,
    count(*) AS legs,
    count(*) FILTER (cancelled) AS cancelled_legs,
    avg(cancelled::INT) AS cancellation_rate
FROM legs
WHERE carrier IS NOT NULL AND sched_departure IS NOT NULL
GROUP BY CUBE (carrier, month)
