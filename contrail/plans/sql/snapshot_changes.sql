WITH fleets AS (
    SELECT
        snapshot_id,
        list_distinct(list(icao24)) AS fleet,
        lag(snapshot_id) OVER (ORDER BY snapshot_id) AS previous_snapshot_id,
        coalesce(lag(fleet) OVER (ORDER BY snapshot_id), []) AS previous_fleet,
    FROM raw_states
    GROUP BY snapshot_id
)
SELECT
    snapshot_id,
    previous_snapshot_id,
    len(fleet) - len(list_intersect(fleet, previous_fleet)) AS appeared,
    len(list_intersect(fleet, previous_fleet)) AS stayed,
    len(previous_fleet) - stayed AS vanished
FROM fleets
