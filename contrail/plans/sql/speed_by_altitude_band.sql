SELECT *, row_count / sum(row_count) OVER (PARTITION BY altitude_band) AS band_share
FROM (
    SELECT
        floor(known_altitude / 1000) * 1000 + 0.0 AS altitude_band,
        round(known_kmh, -1) + 0.0 AS speed_bin,
        count(*) AS row_count
    FROM processed
    WHERE known_kmh IS NOT NULL AND known_altitude IS NOT NULL
    GROUP BY ALL
)
