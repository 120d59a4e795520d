SELECT * FROM raw_states
WHERE origin_country IS NOT NULL AND NOT isnan(longitude) AND NOT isnan(latitude)
