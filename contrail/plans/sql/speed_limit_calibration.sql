WITH RECURSIVE speeds AS (
    SELECT floor(known_altitude / 1000) * 1000 + 0.0 AS altitude_band, known_kmh AS kmh
    FROM processed
    WHERE NOT on_ground AND known_kmh IS NOT NULL AND known_altitude IS NOT NULL
),
steps AS (
    SELECT
        altitude_band, count(*) AS speed_rows, count(*) AS kept_rows,
        min(kmh) AS low, max(kmh) AS high,
        avg(kmh) AS mean_kmh, stddev_pop(kmh) AS deviation
    FROM speeds
    GROUP BY altitude_band
    HAVING count(*) > 30
    UNION ALL
    SELECT altitude_band, speed_rows, count(*), min(kmh), max(kmh), avg(kmh), stddev_pop(kmh)
    FROM steps JOIN speeds USING (altitude_band)
    WHERE kmh BETWEEN low AND high AND abs(kmh - mean_kmh) <= 3 * deviation + 1e-9
    GROUP BY altitude_band, speed_rows, kept_rows
    HAVING count(*) < kept_rows
)
SELECT altitude_band, speed_rows, kept_rows, mean_kmh, mean_kmh + 3 * deviation AS limit_kmh
FROM steps
QUALIFY kept_rows = min(kept_rows) OVER (PARTITION BY altitude_band)
