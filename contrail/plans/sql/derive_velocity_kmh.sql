SELECT snapshot_id, state_pos, velocity, velocity_kmh FROM states
