SELECT
    delay_bin,
    n AS legs,
    n / sum(n) OVER () AS share,
    sum(n) OVER (ORDER BY delay_bin) / sum(n) OVER () AS cumulative_share
FROM (
    SELECT floor(arrival_delay / 15)::BIGINT * 15 AS delay_bin, count(*) AS n
    FROM legs
    WHERE arrival_delay IS NOT NULL
    GROUP BY delay_bin
)
