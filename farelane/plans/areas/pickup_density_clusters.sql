WITH RECURSIVE dense AS (
    SELECT floor(1000 * start_lat)::BIGINT AS y, floor(1000 * start_lon)::BIGINT AS x,
        y || ':' || x AS fine_cell, count(*) AS trips
    FROM filed_trips
    WHERE paid
    GROUP BY y, x
    HAVING count(*) >= 3 AND 2000 * count(*) >= (SELECT count(*) FROM filed_trips WHERE paid)
),
reached(origin, y, x) AS (
    SELECT fine_cell, y, x FROM dense
    UNION
    SELECT origin, dense.y, dense.x
    FROM reached
    JOIN dense ON abs(dense.y - reached.y) <= 1 AND abs(dense.x - reached.x) <= 1
)
SELECT origin AS fine_cell, max(trips) FILTER (dense.fine_cell = origin) AS trips,
    min(dense.fine_cell) AS cluster_id, count(*) AS cluster_cells, sum(trips)::BIGINT AS cluster_trips
FROM reached
JOIN dense USING (y, x)
GROUP BY origin
