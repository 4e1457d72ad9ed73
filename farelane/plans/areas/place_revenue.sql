WITH approaches AS (
    SELECT trip_id, place_id, coalesce(radius_deg, 1 / 111) AS radius,
        end_lat - start_lat AS north, end_lon - start_lon AS east,
        lat - start_lat AS to_north, lon - start_lon AS to_east,
        CASE WHEN north = 0 AND east = 0 THEN 0
            ELSE least(1, greatest(0, (to_north * north + to_east * east) / (north * north + east * east)))
            END AS along,
        sqrt(pow(to_north - along * north, 2) + pow(to_east - along * east, 2)) AS distance
    FROM trip_members
    JOIN places
        ON lat + coalesce(radius_deg, 1) + 0.001 >= least(start_lat, end_lat)
        AND lat - coalesce(radius_deg, 1) - 0.001 <= greatest(start_lat, end_lat)
    WHERE is_full AND isfinite(lat) AND isfinite(lon)
),
passes AS (
    SELECT place_id, taxi_id, fare
    FROM (SELECT DISTINCT trip_id, place_id FROM approaches WHERE distance <= radius AND NOT isnan(radius))
    JOIN trips USING (trip_id)
    WHERE NOT too_fast
)
SELECT place_id, place_name, count(fare) AS trips, count(DISTINCT taxi_id) AS taxis,
    coalesce(sum(fare), 0) AS revenue
FROM places
LEFT JOIN passes USING (place_id)
GROUP BY place_id, place_name
