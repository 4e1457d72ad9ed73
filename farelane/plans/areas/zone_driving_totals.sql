WITH edges AS (
    SELECT zone_id, unnest(boundary) AS a, unnest(list_append(boundary[2:], boundary[1])) AS b
    FROM city_zones
    WHERE len(boundary) >= 3
        AND len([c FOR c IN boundary IF isfinite(c.lat) AND isfinite(c.lon)]) = len(boundary)
),
stretches AS (
    SELECT segment_id, is_full, km, secs, start_lat, start_lon, end_lat, end_lon,
        end_lat - start_lat AS north, end_lon - start_lon AS east
    FROM segments
    WHERE steady
),
-- A stretch is cut by the line of every edge whose box meets its own. Needless cuts change no sum.
cuts AS (
    SELECT segment_id, ((a.lon - start_lon) * (b.lat - a.lat) - (a.lat - start_lat) * (b.lon - a.lon))
        / nullif(east * (b.lat - a.lat) - north * (b.lon - a.lon), 0) AS cut
    FROM stretches
    JOIN edges ON least(start_lat, end_lat) <= greatest(a.lat, b.lat)
        AND greatest(start_lat, end_lat) >= least(a.lat, b.lat)
        AND least(start_lon, end_lon) <= greatest(a.lon, b.lon)
        AND greatest(start_lon, end_lon) >= least(a.lon, b.lon)
    UNION
    SELECT segment_id, unnest([0, 1]) FROM stretches
),
pieces AS (
    SELECT is_full, km * (next_cut - cut) AS km, secs * (next_cut - cut) / 3600 AS "hours",
        start_lat + (cut + next_cut) / 2 * north AS y, start_lon + (cut + next_cut) / 2 * east AS x
    FROM (
        SELECT *, lead(cut) OVER (PARTITION BY segment_id ORDER BY cut) AS next_cut
        FROM cuts
        WHERE cut BETWEEN 0 AND 1
    )
    JOIN stretches USING (segment_id)
    WHERE next_cut IS NOT NULL
),
inside AS (
    SELECT y, x, zone_id
    FROM (SELECT DISTINCT y, x FROM pieces)
    JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE x < a.lon + (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
),
located AS (
    SELECT * FROM pieces LEFT JOIN (SELECT y, x, min(zone_id) AS zone_id FROM inside GROUP BY y, x) USING (y, x)
)
SELECT zones.zone_id,
    coalesce(sum(km) FILTER (is_full), 0) AS full_km, coalesce(sum(km) FILTER (NOT is_full), 0) AS empty_km,
    coalesce(sum("hours") FILTER (is_full), 0) AS full_hours,
    coalesce(sum("hours") FILTER (NOT is_full), 0) AS empty_hours
FROM (SELECT zone_id FROM city_zones UNION SELECT NULL) AS zones
LEFT JOIN located ON located.zone_id IS NOT DISTINCT FROM zones.zone_id
GROUP BY zones.zone_id
