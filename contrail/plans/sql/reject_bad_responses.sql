SELECT snapshot_id, response_id, fetched_at, http_status, body, outcome AS reason
FROM responses
WHERE outcome NOT IN ('accepted', 'empty')
