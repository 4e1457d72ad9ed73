WITH marked AS (
    SELECT *, row_number() OVER track AS place,
        coalesce(lag(ends_at_airport) OVER track
            AND start_ts <= lag(end_ts) OVER track + INTERVAL 30 MINUTE, false) AS goes_on
    FROM segments
    WHERE steady
    WINDOW track AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY taxi_id ORDER BY place) AS visit_no
    FROM marked
    WHERE ends_at_airport
)
SELECT arg_min(segment_id, place) AS visit_id, taxi_id, min(end_ts) AS first_seen,
    max(end_ts) AS last_seen, count(*) AS segments,
    arg_min(was_full, place) AS came_full, arg_max(is_full, place) AS left_full
FROM numbered
GROUP BY taxi_id, visit_no
