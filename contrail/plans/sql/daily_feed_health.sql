WITH daily AS (
    SELECT day, count(DISTINCT snapshot_id) AS snapshots, count(*) AS n
    FROM distinct_states
    GROUP BY day
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily
)
SELECT
    day,
    coalesce(snapshots, 0) AS snapshots,
    coalesce(n, 0) AS row_count,
    usual_rows,
    CASE WHEN n IS NULL THEN 'missed' WHEN n < usual_rows / 2 THEN 'low' ELSE 'ok' END AS health
FROM (
    SELECT day, (SELECT median(n) FROM daily d WHERE c.day - d.day BETWEEN 1 AND 7) AS usual_rows
    FROM calendar c
)
LEFT JOIN daily USING (day)
