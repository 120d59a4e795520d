WITH RECURSIVE routes AS MATERIALIZED (
    SELECT origin, destination
    FROM legs
    WHERE NOT cancelled AND origin <> destination
    GROUP BY ALL
    HAVING count(*) >= 2
),
searches AS (
    SELECT origin, list(destination) AS newest, list_append(newest, origin) AS seen, 1 AS hops
    FROM routes
    GROUP BY origin
    UNION ALL
    SELECT s.origin, list(DISTINCT r.destination), seen || list(DISTINCT r.destination), hops + 1
    FROM (SELECT *, unnest(newest) AS via FROM searches) s
    JOIN routes r ON r.origin = s.via AND NOT list_contains(seen, r.destination)
    GROUP BY s.origin, seen, hops
)
SELECT origin, unnest(newest) AS destination, hops FROM searches
