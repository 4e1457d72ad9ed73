WITH pairs AS (
    SELECT segment_id, taxi_id, start_lat, start_lon, lag(segment_id) OVER track AS previous_id,
        lag(end_lat) OVER track AS last_lat, lag(end_lon) OVER track AS last_lon,
        (epoch_us(start_ts) - epoch_us(lag(end_ts) OVER track)) / 1e6 AS gap_seconds
    FROM segments
    WINDOW track AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)
)
SELECT segment_id, previous_id, taxi_id,
    CASE WHEN gap_seconds > 0 THEN 'gap' WHEN gap_seconds < 0 THEN 'overlap' ELSE 'jump' END AS kind,
    gap_seconds,
    6371.009 * sqrt(pow(radians(start_lat - last_lat), 2)
        + pow(cos(radians((last_lat + start_lat) / 2)) * radians(start_lon - last_lon), 2)) AS gap_km
FROM pairs
WHERE gap_seconds <> 0 OR last_lat <> start_lat OR last_lon <> start_lon
