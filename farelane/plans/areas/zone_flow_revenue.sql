WITH edges AS (
    SELECT zone_id, unnest(boundary) AS a, unnest(list_append(boundary[2:], boundary[1])) AS b
    FROM city_zones
    WHERE len(boundary) >= 3
        AND len([c FOR c IN boundary IF isfinite(c.lat) AND isfinite(c.lon)]) = len(boundary)
),
points AS (
    SELECT start_lat AS y, start_lon AS x FROM filed_trips
    UNION
    SELECT end_lat, end_lon FROM filed_trips
),
inside AS (
    SELECT y, x, zone_id
    FROM points
    JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE x < a.lon + (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
located AS (SELECT y, x, min(zone_id) AS zone_id FROM inside GROUP BY y, x)
SELECT origin.zone_id AS from_zone_id, destination.zone_id AS to_zone_id,
    count(*) AS trips, sum(fare) AS revenue, count(*) FILTER (near_airport) AS airport_trips,
    coalesce(sum(fare) FILTER (near_airport), 0) AS airport_revenue
FROM filed_trips
LEFT JOIN located AS origin ON origin.y = start_lat AND origin.x = start_lon
LEFT JOIN located AS destination ON destination.y = end_lat AND destination.x = end_lon
WHERE paid
GROUP BY from_zone_id, to_zone_id
