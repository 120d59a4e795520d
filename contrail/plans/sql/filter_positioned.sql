SELECT * FROM raw_states
WHERE callsign IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
