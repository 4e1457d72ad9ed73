WITH nearest AS (
    SELECT p.segment_id, e.segment_id AS empty_segment_id, e.taxi_id AS empty_taxi_id,
        6371.009 * sqrt(pow(radians(e.end_lat - p.end_lat), 2)
            + pow(cos(radians((p.end_lat + e.end_lat) / 2)) * radians(e.end_lon - p.end_lon), 2))
            AS apart_km
    FROM (FROM segments WHERE pickup) AS p
    JOIN (FROM segments WHERE NOT is_full) AS e
        ON e.end_ts BETWEEN p.end_ts - INTERVAL 120 SECOND AND p.end_ts
    WHERE e.taxi_id <> p.taxi_id AND apart_km <= 3
    QUALIFY row_number() OVER (PARTITION BY p.segment_id ORDER BY round(apart_km, 6), e.segment_id) = 1
)
SELECT segment_id, taxi_id, empty_segment_id, empty_taxi_id, apart_km AS km
FROM segments
LEFT JOIN nearest USING (segment_id)
WHERE pickup
