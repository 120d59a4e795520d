WITH contacts AS (
    SELECT
        *,
        (last_contact::HUGEINT - lag(last_contact) OVER track <= 1800) IS NOT TRUE AS starts
    FROM raw_states
    WHERE icao24 IS NOT NULL AND last_contact IS NOT NULL
    WINDOW track AS (PARTITION BY icao24 ORDER BY last_contact)
)
SELECT
    icao24,
    min(last_contact) AS start_time,
    max(last_contact) AS end_time,
    count(*) AS reports,
    count(*) FILTER (on_ground) AS ground_reports
FROM (
    SELECT *, sum(starts::INT) OVER (PARTITION BY icao24 ORDER BY last_contact) AS session
    FROM contacts
)
GROUP BY icao24, session
