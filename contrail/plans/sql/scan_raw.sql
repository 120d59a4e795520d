SELECT * FROM raw_states
