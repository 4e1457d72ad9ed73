WITH ticks AS (
    SELECT *,
        unnest(generate_series(time_bucket(INTERVAL 5 MINUTE, start_ts), end_ts, INTERVAL 5 MINUTE)) AS tick
    FROM segments
    WHERE steady
)
SELECT taxi_id, tick, segment_id,
    start_lat + (end_lat - start_lat) * epoch(tick - start_ts) / secs AS lat,
    start_lon + (end_lon - start_lon) * epoch(tick - start_ts) / secs AS lon,
    is_full
FROM ticks
WHERE start_ts <= tick AND tick < end_ts
QUALIFY row_number() OVER (
    PARTITION BY taxi_id, tick ORDER BY start_ts DESC, end_ts DESC, segment_id DESC) = 1
