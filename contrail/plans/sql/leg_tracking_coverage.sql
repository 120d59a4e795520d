SELECT
    leg_id,
    l.icao24,
    count(s.last_contact) AS reports,
    min(s.last_contact) AS first_contact,
    max(s.last_contact) AS last_contact,
    max(known_altitude) AS max_altitude
FROM legs l
LEFT JOIN distinct_states s
    ON s.icao24 = l.icao24
    AND s.last_contact::HUGEINT * 1000000
        BETWEEN epoch_us(actual_departure) AND epoch_us(actual_arrival)
WHERE NOT cancelled AND l.icao24 IS NOT NULL AND actual_departure <= actual_arrival
GROUP BY leg_id, l.icao24
