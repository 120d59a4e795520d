SELECT
    snapshot_id,
    raw_rows,
    count(*) FILTER (fate = 'no_callsign') AS no_callsign,
    count(*) FILTER (fate = 'no_position') AS no_position,
    count(*) FILTER (fate = 'no_country') AS no_country,
    row_count AS processed_rows,
    status,
    row_count AS published_rows
FROM graded JOIN (
    SELECT
        snapshot_id,
        CASE
            WHEN callsign IS NULL THEN 'no_callsign'
            WHEN (isnan(longitude) OR isnan(latitude)) IS NOT FALSE THEN 'no_position'
            WHEN origin_country IS NULL THEN 'no_country'
        END AS fate
    FROM raw_states
) USING (snapshot_id)
GROUP BY ALL
