SELECT
    leg_id, flight_date, carrier, origin, destination, cancelled,
    departure_delay, arrival_delay, departure_delay + arrival_delay AS total_delay, invalid_times
FROM legs
