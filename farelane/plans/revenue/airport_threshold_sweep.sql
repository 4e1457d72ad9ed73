WITH extremes AS (
    SELECT trip_id, min(line_distance) AS closest,
        min(CASE WHEN secs <> 0 THEN km / (secs / 3600) WHEN km > 0 THEN 'inf'::DOUBLE ELSE 0 END) AS slowest
    FROM trip_members
    WHERE is_full
    GROUP BY trip_id
)
SELECT radius_m, max_kmh, count(trip_id) AS trip_count, coalesce(sum(fare), 0) AS revenue
FROM (
    SELECT *, unnest([80, 120, 200, 300]) AS max_kmh FROM (SELECT unnest([500, 1000, 2000, 4000]) AS radius_m)
)
LEFT JOIN (extremes JOIN trips USING (trip_id)) ON closest <= radius_m / 111000 AND slowest <= max_kmh
GROUP BY radius_m, max_kmh
