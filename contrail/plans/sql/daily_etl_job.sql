SELECT
    snapshot_id,
    count(state_pos) AS raw_rows,
    count(*) FILTER (kept) AS processed_rows,
    CASE
        WHEN raw_rows = 0 THEN 'EMPTY'
        WHEN count(*) FILTER (kept) = 0 THEN 'FAIL'
        WHEN bool_or(kept AND (kmh < 0 OR kmh > 1500 OR baro_altitude > 20000)) THEN 'WARN'
        ELSE 'PASS'
    END AS status,
    if(status = 'FAIL', 0, raw_rows) AS lake_raw_rows,
    count(*) FILTER (kept) AS lake_processed_rows
FROM (SELECT DISTINCT snapshot_id FROM responses)
LEFT JOIN (
    SELECT
        *,
        round(velocity * 3.6, 2) AS kmh,
        callsign IS NOT NULL AND origin_country IS NOT NULL
            AND longitude IS NOT NULL AND latitude IS NOT NULL AS kept
    FROM extracted
) USING (snapshot_id)
GROUP BY snapshot_id
