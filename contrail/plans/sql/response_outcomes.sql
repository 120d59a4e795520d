SELECT response_id, snapshot_id, deliveries, outcome, state_count FROM responses
