SELECT round(velocity_kmh, -1) + 0.0 AS speed_bin, count(*) AS count
FROM processed
WHERE velocity_kmh IS NOT NULL
GROUP BY ALL
ORDER BY ALL
