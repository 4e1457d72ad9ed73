WITH sound AS (SELECT * FROM trips WHERE is_full AND NOT ever_too_fast AND straight_km >= 1),
usual AS (
    SELECT start_cell, end_cell, count(*) AS peers,
        list_sort(list(path_km))[(count(*) + 1) // 2] AS median_path_km
    FROM sound
    GROUP BY start_cell, end_cell
)
SELECT trip_id, taxi_id, straight_km, path_km, peers, median_path_km,
    peers >= 3 AND path_km > 1.25 * median_path_km AS is_detour
FROM sound
JOIN usual USING (start_cell, end_cell)
