WITH there AS (SELECT * FROM segments WHERE ends_at_airport AND received_at <= end_ts + INTERVAL 1 HOUR)
SELECT d.segment_id AS dropoff_id, d.taxi_id, d.end_ts AS dropoff_at,
    p.segment_id AS pickup_id, epoch(p.end_ts - d.end_ts) AS wait_seconds
FROM (FROM there WHERE dropoff) AS d
LEFT JOIN (FROM there WHERE pickup) AS p
    ON p.taxi_id = d.taxi_id AND p.end_ts > d.end_ts AND p.end_ts <= d.end_ts + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY d.segment_id ORDER BY p.end_ts, p.segment_id) = 1
