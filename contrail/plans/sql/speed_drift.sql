WITH shares AS (
    SELECT
        day,
        round(known_kmh, -1) + 0.0 AS bin,
        count(*) AS n,
        n / sum(n) OVER (PARTITION BY day) AS share
    FROM processed
    WHERE known_kmh IS NOT NULL
    GROUP BY day, bin
),
days AS (
    SELECT day, sum(n)::BIGINT AS speed_rows, lag(day) OVER (ORDER BY day) AS previous_day
    FROM shares
    GROUP BY day
)
SELECT
    *,
    CASE WHEN previous_day IS NOT NULL THEN 1 - (
        SELECT coalesce(sum(least(a.share, b.share)), 0)
        FROM shares a JOIN shares b USING (bin)
        WHERE a.day = days.day AND b.day = days.previous_day
    ) END AS drift
FROM days
