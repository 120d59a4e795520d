WITH cells AS (
    SELECT column_name, value AS text, trim(value, ' ') = '' AS hollow, NULL::DOUBLE AS number
    FROM raw_states
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (icao24, callsign, origin_country, squawk))
    UNION ALL
    SELECT column_name, value::VARCHAR, false, value
    FROM raw_states
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (time_position, last_contact, position_source))
    UNION ALL
    SELECT column_name, (value + 0.0)::VARCHAR, isnan(value), if(isnan(value), NULL, value)
    FROM raw_states
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        longitude, latitude, baro_altitude, velocity, true_track, vertical_rate, geo_altitude
    ))
    UNION ALL
    SELECT column_name, value::VARCHAR, false, NULL
    FROM raw_states UNPIVOT INCLUDE NULLS (value FOR column_name IN (on_ground, spi))
    UNION ALL
    SELECT 'sensors', sensors::VARCHAR, len(sensors) = 0, NULL FROM raw_states
)
SELECT
    column_name,
    count(*) - count(text) AS null_rows,
    count(*) FILTER (hollow) AS hollow_rows,
    count(DISTINCT text) AS distinct_values,
    min(number) AS min_value,
    max(number) AS max_value
FROM cells
GROUP BY column_name
