SELECT *, rank() OVER (PARTITION BY month ORDER BY on_time_share DESC)::INT AS carrier_rank
FROM (
    SELECT
        month,
        carrier,
        count(*) AS arrivals,
        count(*) FILTER (arrival_delay < 15) AS on_time,
        on_time / arrivals AS on_time_share
    FROM legs
    WHERE carrier IS NOT NULL AND month IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY month, carrier
)
