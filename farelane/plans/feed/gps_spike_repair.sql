WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id) AS place
    FROM segments
),
spikes AS (
    SELECT a.segment_id, b.segment_id AS second_id, a.taxi_id, a.place, a.start_ts, b.end_ts, b.is_full,
        6371.009 * sqrt(pow(radians(b.end_lat - a.start_lat), 2)
            + pow(cos(radians((a.start_lat + b.end_lat) / 2)) * radians(b.end_lon - a.start_lon), 2))
            AS direct_km
    FROM placed AS a
    JOIN placed AS b ON a.taxi_id = b.taxi_id AND a.place + 1 = b.place
    WHERE a.too_fast AND b.too_fast
        AND a.end_ts = b.start_ts AND a.end_lat = b.start_lat AND a.end_lon = b.start_lon
        AND if(a.secs + b.secs = 0, direct_km = 0, direct_km / ((a.secs + b.secs) / 3600) <= 200)
),
merged AS (
    SELECT *
    FROM (SELECT *, place - row_number() OVER (PARTITION BY taxi_id ORDER BY place) AS chain FROM spikes)
    QUALIFY row_number() OVER (PARTITION BY taxi_id, chain ORDER BY place) % 2 = 1
)
SELECT segment_id, taxi_id, start_ts, end_ts, km, is_full, false AS repaired
FROM segments
WHERE segment_id NOT IN (SELECT unnest([segment_id, second_id]) FROM merged)
UNION ALL
SELECT segment_id, taxi_id, start_ts, end_ts, direct_km, is_full, true FROM merged
