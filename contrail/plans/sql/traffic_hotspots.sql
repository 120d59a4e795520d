WITH RECURSIVE dense AS (
    SELECT
        (floor(2 * longitude)::INT + 360) % 720 AS x,
        least(floor(2 * latitude)::INT + 180, 359) AS y,
        y * 720 + x AS cell_id,
        count(*) AS flight_count
    FROM processed
    WHERE on_map
    GROUP BY x, y
    QUALIFY flight_count * 2000 >= sum(flight_count) OVER ()
),
touching AS (
    SELECT a.cell_id, b.cell_id AS other
    FROM dense a JOIN dense b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 719)
),
reached AS (
    SELECT cell_id, other FROM touching
    UNION
    SELECT r.cell_id, t.other FROM reached r JOIN touching t ON t.cell_id = r.other
)
SELECT cell_id, flight_count, min(other) AS hotspot_id, count(*) AS hotspot_cells
FROM dense JOIN reached USING (cell_id)
GROUP BY cell_id, flight_count
