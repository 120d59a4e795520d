-- Views that the other statements share.
WITH states AS (
    SELECT
        *,
        round(velocity * 3.6, 2) + 0.0 AS velocity_kmh,
        strptime(snapshot_id[1:8], '%Y%m%d')::DATE AS day,
        snapshot_id[1:4] || '-' || snapshot_id[5:6] AS month,
        if(isnan(baro_altitude), NULL, baro_altitude) AS known_altitude,
        if(isnan(velocity_kmh), NULL, velocity_kmh) AS known_kmh,
        nullif(upper(trim(callsign, ' ')), '') AS tidy_callsign,
        longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AS on_map,
        coalesce(
            callsign IS NOT NULL AND origin_country IS NOT NULL
            AND NOT isnan(longitude) AND NOT isnan(latitude),
            false
        ) AS is_processed,
        (velocity_kmh < 0 OR velocity_kmh > 1500 OR baro_altitude > 20000) IS TRUE AS is_anomaly
    FROM raw_states
),
processed AS (SELECT * FROM states WHERE is_processed),
distinct_states AS (SELECT DISTINCT ON (snapshot_id, state_pos) * FROM states),
processed_rows AS (
    SELECT *, round(velocity * 3.6, 2) + 0.0 AS velocity_kmh
    FROM raw_states
    WHERE callsign IS NOT NULL AND origin_country IS NOT NULL
        AND NOT isnan(longitude) AND NOT isnan(latitude)
),
graded AS (
    SELECT
        snapshot_id,
        count(*) AS raw_rows,
        count(*) FILTER (is_processed) AS row_count,
        count(*) FILTER (is_processed AND velocity_kmh < 0) AS negative_speed_rows,
        count(*) FILTER (is_processed AND velocity_kmh > 1500) AS overspeed_rows,
        count(*) FILTER (is_processed AND baro_altitude > 20000) AS over_altitude_rows,
        CASE
            WHEN row_count = 0 THEN 'FAIL'
            WHEN bool_or(is_processed AND is_anomaly) THEN 'WARN'
            ELSE 'PASS'
        END AS status
    FROM states
    GROUP BY snapshot_id
),
countries AS (
    SELECT
        origin_country,
        count(*) AS flight_count,
        count(velocity_kmh) AS speed_rows,
        round(avg(round(velocity_kmh * 100))) / 100 AS avg_velocity,
        round(avg(baro_altitude)) AS avg_altitude
    FROM processed
    GROUP BY origin_country
),
speed_altitude AS (
    SELECT
        CASE
            WHEN min(velocity_kmh) < max(velocity_kmh) AND min(baro_altitude) < max(baro_altitude)
            THEN if(bool_and(isfinite(velocity_kmh + baro_altitude)), r, 'NaN')
        END AS corr_speed_altitude
    FROM processed, (
        SELECT corr(velocity_kmh, baro_altitude) AS r
        FROM processed
        WHERE isfinite(velocity_kmh + baro_altitude)
    )
    WHERE velocity_kmh IS NOT NULL AND baro_altitude IS NOT NULL
    GROUP BY r
),
responses AS (
    SELECT
        *,
        strftime(make_timestamp(epoch_us(fetched_at)), '%Y%m%d_%H%M%S') AS snapshot_id,
        CASE WHEN json_valid(body) THEN body::JSON END AS document,
        CASE
            WHEN http_status IS NULL OR http_status BETWEEN 400 AND 599 THEN 'request_failed'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN coalesce((document -> 'states')::VARCHAR, 'null') IN ('null', '[]') THEN 'empty'
            WHEN list_distinct(json_type(document, '$.states[*]')) = ['ARRAY']
                AND list_max(json_array_length(document, '$.states[*]')) = 17 THEN 'accepted'
            ELSE 'bad_shape'
        END AS outcome,
        if(outcome = 'accepted', json_array_length(document, '$.states'), 0)::INT AS state_count
    FROM (SELECT *, count(*) AS deliveries FROM api_responses GROUP BY ALL)
),
extracted AS (
    SELECT
        snapshot_id,
        response_id,
        state_pos::INT AS state_pos,
        v[1] AS icao24,
        v[2] AS callsign,
        v[3] AS origin_country,
        try_cast(whole[4] AS BIGINT) AS time_position,
        try_cast(whole[5] AS BIGINT) AS last_contact,
        number[6] AS longitude,
        number[7] AS latitude,
        number[8] AS baro_altitude,
        CASE v[9] WHEN 'true' THEN true WHEN 'false' THEN false END AS on_ground,
        number[10] AS velocity,
        number[11] AS true_track,
        number[12] AS vertical_rate,
        try_cast(state -> 12 AS INT[]) AS sensors,
        number[14] AS geo_altitude,
        v[15] AS squawk,
        CASE v[16] WHEN 'true' THEN true WHEN 'false' THEN false END AS spi,
        try_cast(whole[17] AS INT) AS position_source
    FROM (
        SELECT
            *,
            state ->> '$[*]' AS v,
            [try_cast(x AS DOUBLE) FOR x IN v] AS number,
            [if(x = floor(x), x, NULL) FOR x IN number] AS whole
        FROM (
            SELECT
                snapshot_id,
                response_id,
                unnest(range(state_count)) AS state_pos,
                unnest(document -> '$.states[*]') AS state
            FROM responses
            WHERE outcome = 'accepted'
        )
    )
),
legacy AS (
    SELECT
        file_name[13:27] AS snapshot_id,
        * EXCLUDE (file_name) REPLACE (
            try_cast(trunc(time_position) AS BIGINT) AS time_position,
            NULL::INT[] AS sensors,
            try_cast(position_source AS INT) AS position_source
        )
    FROM legacy_states
    WHERE regexp_full_match(file_name, 'flights_raw_[0-9]{8}_[0-9]{6}\.parquet')
        AND try_strptime(file_name[13:27], '%Y%m%d_%H%M%S') IS NOT NULL
),
current_legs AS (
    SELECT DISTINCT ON (leg_id) * FROM flight_legs ORDER BY leg_id, revision DESC
),
legs AS (
    SELECT
        l.* REPLACE (
            coalesce(c.carrier_code, nullif(upper(trim(l.carrier, ' ')), '')) AS carrier,
            coalesce(o.airport_code, nullif(upper(trim(l.origin, ' ')), '')) AS origin,
            coalesce(d.airport_code, nullif(upper(trim(l.destination, ' ')), '')) AS destination,
            l.cancelled IS TRUE AS cancelled
        ),
        make_timestamp(epoch_us(sched_departure))::DATE AS flight_date,
        strftime(flight_date, '%Y-%m') AS month,
        (actual_arrival < actual_departure) IS TRUE AS invalid_times,
        CASE WHEN l.cancelled IS NOT TRUE AND NOT invalid_times
            THEN (epoch_us(actual_departure) - epoch_us(sched_departure)) / 6e7
        END AS departure_delay,
        CASE WHEN l.cancelled IS NOT TRUE AND NOT invalid_times
            THEN (epoch_us(actual_arrival) - epoch_us(sched_arrival)) / 6e7
        END AS arrival_delay
    FROM current_legs l
    LEFT JOIN carriers c ON c.short_code = upper(trim(l.carrier, ' '))
    LEFT JOIN airports o ON o.short_code = upper(trim(l.origin, ' '))
    LEFT JOIN airports d ON d.short_code = upper(trim(l.destination, ' '))
)
