SELECT
    tidy_callsign[1:3] AS carrier_code,
    carrier_name,
    count(*) AS flight_count,
    count(DISTINCT tidy_callsign) AS callsigns,
    count(DISTINCT icao24) AS aircraft,
    avg(known_kmh) AS avg_velocity
FROM processed LEFT JOIN carriers ON carriers.carrier_code = tidy_callsign[1:3]
WHERE regexp_full_match(tidy_callsign, '[A-Z]{3}[0-9]{1,4}')
GROUP BY 1, 2
