SELECT
    snapshot_id,
    state_pos,
    to_timestamp(taken) AS snapshot_time,
    to_timestamp(positioned) AS position_time,
    to_timestamp(contacted) AS contact_time,
    taken - contacted AS contact_age_s,
    tidy_callsign AS flight_id,
    CASE WHEN is_airline THEN tidy_callsign[1:3] END AS carrier_code,
    CASE WHEN is_airline THEN tidy_callsign[4:]::INT END AS flight_number
FROM (
    SELECT
        *,
        epoch(strptime(snapshot_id, '%Y%m%d_%H%M%S'))::BIGINT AS taken,
        if(time_position BETWEEN -62135596800 AND 253402300799, time_position, NULL) AS positioned,
        if(last_contact BETWEEN -62135596800 AND 253402300799, last_contact, NULL) AS contacted,
        regexp_full_match(tidy_callsign, '[A-Z]{3}[0-9]{1,4}') AS is_airline
    FROM processed
)
