SELECT kind, code, count(*) AS legs, min(leg_id) AS example_leg_id
FROM (
    SELECT leg_id, 'carrier' AS kind, carrier AS code FROM legs
    WHERE carrier NOT IN (SELECT carrier_code FROM carriers)
    UNION
    SELECT leg_id, 'airport', code
    FROM (SELECT leg_id, unnest([origin, destination]) AS code FROM legs)
    WHERE code NOT IN (SELECT airport_code FROM airports)
)
WHERE code IS NOT NULL
GROUP BY kind, code
