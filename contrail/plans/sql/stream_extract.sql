SELECT
    snapshot_id,
    count(DISTINCT response_id) AS responses,
    count(*) AS row_count,
    count(DISTINCT icao24) AS aircraft,
    count(longitude + latitude) AS positioned_rows
FROM extracted
GROUP BY snapshot_id
