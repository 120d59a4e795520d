SELECT
    icao24,
    last_contact - (last_contact % 3600 + 3600) % 3600 AS hour_start,
    count(DISTINCT last_contact) AS violations,
    min(last_contact) AS first_time,
    max(last_contact) AS last_time
FROM processed
WHERE is_anomaly AND icao24 IS NOT NULL AND last_contact IS NOT NULL
GROUP BY icao24, hour_start
HAVING violations >= 2
