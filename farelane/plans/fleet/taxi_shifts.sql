WITH marked AS (
    SELECT *, start_ts > INTERVAL 2 HOUR + max(end_ts) OVER (
        PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_break
    FROM segments
    WHERE steady
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (
        PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id) AS shift_no
    FROM marked
)
SELECT taxi_id, min(start_ts) AS shift_start, max(end_ts) AS shift_end, count(*) AS segments,
    count(*) FILTER (pickup) AS pickups, sum(km) AS driven_km,
    coalesce(sum(km) FILTER (is_full), 0) AS full_km
FROM numbered
GROUP BY taxi_id, shift_no
