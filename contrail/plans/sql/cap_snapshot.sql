SELECT
    response_id, state_pos, state_count AS states_in_response,
    icao24, callsign, origin_country, last_contact
FROM extracted JOIN responses USING (response_id)
WHERE state_pos < 200
