SELECT
    snapshot_id,
    count(*) - count(longitude) AS null_longitude,
    count(*) - count(latitude) AS null_latitude,
    count(*) - count(origin_country) AS null_origin_country
FROM raw_states
GROUP BY snapshot_id
