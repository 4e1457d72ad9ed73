WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT segment_id, taxi_id, start_ts, end_ts, start_lat, start_lon, end_lat, end_lon, is_full, km,
        row_number() OVER track AS place,
        start_ts > lag(end_ts) OVER track + INTERVAL 600 SECOND AS after_pause
    FROM segments
    WHERE steady
    WINDOW track AS (PARTITION BY taxi_id ORDER BY start_ts, end_ts, segment_id)
),
exits AS (
    SELECT a.segment_id, coalesce(min(b.place) FILTER (
            b.place > a.place AND b.after_pause
            OR 6371.009 * sqrt(pow(radians(b.start_lat - a.start_lat), 2)
                + pow(cos(radians((a.start_lat + b.start_lat) / 2)) * radians(b.start_lon - a.start_lon), 2)) > 0.1
            OR 6371.009 * sqrt(pow(radians(b.end_lat - a.start_lat), 2)
                + pow(cos(radians((a.start_lat + b.end_lat) / 2)) * radians(b.end_lon - a.start_lon), 2)) > 0.1
        ), max(b.place) + 1) AS exit_place
    FROM numbered a JOIN numbered b ON a.taxi_id = b.taxi_id AND b.place >= a.place
    WHERE a.km <= 0.1
    GROUP BY a.segment_id
),
long_runs AS MATERIALIZED (
    SELECT a.segment_id AS stop_id, a.taxi_id, a.start_ts, a.start_lat AS lat, a.start_lon AS lon,
        max(b.end_ts) AS end_ts, count(*) AS segments, count(*) FILTER (b.is_full) AS full_segments,
        a.place, exit_place
    FROM numbered a
    JOIN exits USING (segment_id)
    JOIN numbered b ON a.taxi_id = b.taxi_id AND b.place >= a.place AND b.place < exit_place
    GROUP BY ALL
    HAVING max(b.end_ts) >= a.start_ts + INTERVAL 300 SECOND
),
chosen(taxi_id, stop_id, exit_place) AS (
    SELECT DISTINCT taxi_id, NULL::BIGINT, 0::BIGINT FROM long_runs
    UNION ALL
    SELECT run.taxi_id, arg_min(run.stop_id, run.place), arg_min(run.exit_place, run.place)
    FROM chosen JOIN long_runs run ON run.taxi_id = chosen.taxi_id AND run.place >= chosen.exit_place
    GROUP BY run.taxi_id
)
SELECT * EXCLUDE (place, exit_place) FROM long_runs SEMI JOIN chosen USING (stop_id)
