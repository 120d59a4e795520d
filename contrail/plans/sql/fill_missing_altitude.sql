WITH airborne AS (
    SELECT * FROM distinct_states
    WHERE NOT on_ground AND icao24 IS NOT NULL AND last_contact IS NOT NULL
),
known AS (
    SELECT icao24, last_contact::HUGEINT AS moment, avg(known_altitude) AS altitude
    FROM airborne
    WHERE known_altitude IS NOT NULL
    GROUP BY ALL
)
SELECT
    snapshot_id, state_pos, gap.icao24, last_contact,
    CASE
        WHEN b.moment = last_contact THEN b.altitude
        WHEN last_contact - b.moment <= 900 AND a.moment - last_contact <= 900
        THEN b.altitude
            + (a.altitude - b.altitude) * (last_contact - b.moment) / (a.moment - b.moment)
    END AS filled_altitude
FROM airborne gap
ASOF LEFT JOIN known b ON b.icao24 = gap.icao24 AND gap.last_contact >= b.moment
ASOF LEFT JOIN known a ON a.icao24 = gap.icao24 AND gap.last_contact <= a.moment
WHERE known_altitude IS NULL
