-- The terms that the statements share. All times are UTC, without a zone.
WITH feed AS NOT MATERIALIZED (
    SELECT * REPLACE (
        make_timestamp(epoch_us(start_ts)) AS start_ts,
        make_timestamp(epoch_us(end_ts)) AS end_ts,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM gps_segments
),
segments AS (
    SELECT *,
        6371.009 * sqrt(pow(radians(end_lat - start_lat), 2)
            + pow(cos(radians((start_lat + end_lat) / 2)) * radians(end_lon - start_lon), 2)) AS km,
        (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS secs,
        CASE WHEN secs = 0 THEN km > 0 ELSE km / (secs / 3600) > 200 END AS too_fast,
        NOT too_fast AND secs > 0 AND secs <= 600 AS steady,
        coalesce(start_status NOT LIKE 'E%', true) AS was_full,
        coalesce(end_status NOT LIKE 'E%', true) AS is_full,
        NOT was_full AND is_full AS pickup,
        was_full AND NOT is_full AS dropoff,
        (end_lat - start_lat) / nullif(end_lon - start_lon, 0) AS slope,
        abs(start_lat + slope * (-122.37896 - start_lon) - 37.62131) / sqrt(1 + slope * slope)
            AS line_distance,
        coalesce(line_distance <= 1 / 111, false) AS near_airport,
        sqrt(pow(start_lat - 37.62131, 2) + pow(start_lon + 122.37896, 2)) <= 1 / 111
            AS starts_at_airport,
        sqrt(pow(end_lat - 37.62131, 2) + pow(end_lon + 122.37896, 2)) <= 1 / 111
            AS ends_at_airport,
        floor(100 * start_lat)::BIGINT || ':' || floor(100 * start_lon)::BIGINT AS start_cell,
        floor(100 * end_lat)::BIGINT || ':' || floor(100 * end_lon)::BIGINT AS end_cell
    FROM feed
    WHERE taxi_id IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL
        AND abs(start_lat) <= 90 AND abs(end_lat) <= 90
        AND abs(start_lon) <= 180 AND abs(end_lon) <= 180
),
-- The sets of segments from which trips are made, each under a name.
variant_segments AS NOT MATERIALIZED (
    SELECT 'end' AS variant, * FROM segments
    UNION ALL SELECT 'start', * REPLACE (was_full AS is_full) FROM segments
    UNION ALL SELECT 'either', * REPLACE (was_full OR is_full AS is_full) FROM segments
    UNION ALL SELECT 'both', * REPLACE (was_full AND is_full AS is_full) FROM segments
    UNION ALL SELECT 'soon_after_end', * FROM segments WHERE received_at <= end_ts + INTERVAL 1 HOUR
    UNION ALL SELECT 'soon_after_start', * FROM segments WHERE received_at <= start_ts + INTERVAL 1 HOUR
),
variant_members AS NOT MATERIALIZED (
    SELECT *, sum(opens) OVER (PARTITION BY variant, taxi_id, is_full ORDER BY place) AS run
    FROM (
        SELECT *, row_number() OVER track AS place,
            CASE WHEN lag(end_lat) OVER track = start_lat AND lag(end_lon) OVER track = start_lon
                THEN 0 ELSE 1 END AS opens
        FROM variant_segments
        WINDOW track AS (PARTITION BY variant, taxi_id, is_full ORDER BY start_ts, end_ts, segment_id)
    )
),
variant_trips AS NOT MATERIALIZED (
    SELECT *,
        6371.009 * sqrt(pow(radians(end_lat - start_lat), 2)
            + pow(cos(radians((start_lat + end_lat) / 2)) * radians(end_lon - start_lon), 2))
            AS straight_km,
        3.25 + 1.79 * straight_km AS fare,
        is_full AND NOT too_fast AND near_airport AS airport_trip,
        sqrt(pow(start_lat - 37.62131, 2) + pow(start_lon + 122.37896, 2)) <= 1 / 111
            AS starts_at_airport,
        sqrt(pow(end_lat - 37.62131, 2) + pow(end_lon + 122.37896, 2)) <= 1 / 111
            AS ends_at_airport,
        floor(100 * start_lat)::BIGINT || ':' || floor(100 * start_lon)::BIGINT AS start_cell,
        floor(100 * end_lat)::BIGINT || ':' || floor(100 * end_lon)::BIGINT AS end_cell
    FROM (
        SELECT variant, taxi_id, is_full, run,
            arg_min(segment_id, place) AS trip_id, arg_min(start_ts, place) AS start_ts,
            arg_min(start_lat, place) AS start_lat, arg_min(start_lon, place) AS start_lon,
            arg_max(end_ts, place) AS end_ts,
            arg_max(end_lat, place) AS end_lat, arg_max(end_lon, place) AS end_lon,
            count(*) AS segments, sum(secs) / 3600 AS "hours", sum(km) AS path_km,
            bool_and(too_fast) AS too_fast, bool_or(too_fast) AS ever_too_fast,
            bool_or(near_airport) AS near_airport
        FROM variant_members
        GROUP BY variant, taxi_id, is_full, run
    )
),
trips AS (SELECT * FROM variant_trips WHERE variant = 'end'),
trip_members AS (
    SELECT *, arg_min(segment_id, place) OVER (PARTITION BY taxi_id, is_full, run) AS trip_id
    FROM variant_members
    WHERE variant = 'end'
),
-- Every text line with its fields, and with each field read as an id, a number and a time.
line_fields AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+')
            THEN try_cast(fields[1] AS INTEGER)::BIGINT END AS id,
        [CASE WHEN regexp_full_match(f, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*')
                AND isfinite(try_cast(f AS DOUBLE))
            THEN try_cast(f AS DOUBLE) END FOR f IN fields] AS numbers,
        [CASE WHEN regexp_full_match(f, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND f NOT LIKE '0000%'
            THEN try_strptime(f, '%Y-%m-%d %H:%M:%S') END
            FOR f IN [if(kind = 'segment', replace(g, '''', ''), g) FOR g IN fields]] AS times
    FROM (
        SELECT 'segment' AS kind, line_id, file_name, make_timestamp(epoch_us(received_at)) AS received_at,
            raw_line, string_split(raw_line, ',')[:9] AS fields
        FROM segment_lines
        UNION ALL
        SELECT 'trip', line_id, file_name, NULL, raw_line, string_split(raw_line, ',')[:10] FROM trip_lines
        UNION ALL
        SELECT 'ride', NULL, file_name, NULL, raw_line, string_split(raw_line, ' ')[:7] FROM trip_end_lines
    )
),
read_segment_lines AS (
    SELECT line_id, file_name, received_at, raw_line, len(fields) AS field_count, id AS taxi_id,
        times[2] AS start_ts, numbers[3] AS start_lat, numbers[4] AS start_lon,
        times[6] AS end_ts, numbers[7] AS end_lat, numbers[8] AS end_lon,
        CASE WHEN length(fields[9]) >= 2 THEN substring(fields[9], 2, 1) <> 'E' END AS is_full
    FROM line_fields
    WHERE kind = 'segment'
),
filed_segments AS (SELECT * FROM read_segment_lines WHERE COLUMNS(*) IS NOT NULL),
filed_trips AS (
    SELECT *,
        6371.009 * sqrt(pow(radians(end_lat - start_lat), 2)
            + pow(cos(radians((start_lat + end_lat) / 2)) * radians(end_lon - start_lon), 2)) AS km,
        3.25 + 1.79 * km AS fare,
        start_ts::DATE AS trip_date,
        strftime(start_ts, '%Y-%m') AS trip_month,
        is_full AND NOT too_fast AS paid,
        paid AND near_airport AS airport_trip,
        sqrt(pow(start_lat - 37.62131, 2) + pow(start_lon + 122.37896, 2)) <= 1 / 111
            AS starts_at_airport,
        sqrt(pow(end_lat - 37.62131, 2) + pow(end_lon + 122.37896, 2)) <= 1 / 111
            AS ends_at_airport,
        floor(100 * start_lat)::BIGINT || ':' || floor(100 * start_lon)::BIGINT AS start_cell,
        floor(100 * end_lat)::BIGINT || ':' || floor(100 * end_lon)::BIGINT AS end_cell
    FROM (
        SELECT line_id, file_name, id AS taxi_id, numbers[2] AS "hours",
            numbers[3] AS start_lat, numbers[4] AS start_lon, numbers[5] AS end_lat, numbers[6] AS end_lon,
            lower(fields[7]) = 'true' AS is_full, lower(fields[8]) = 'true' AS too_fast,
            lower(fields[9]) = 'true' AS near_airport, times[10] AS start_ts
        FROM line_fields
        WHERE kind = 'trip'
    )
    WHERE COLUMNS(*) IS NOT NULL
),
dated_trips AS (SELECT * FROM filed_trips WHERE airport_trip AND km > 0),
daily_series AS (
    SELECT trip_date, count(fare) AS trips, coalesce(sum(fare), 0) AS revenue
    FROM (
        SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date
        FROM dated_trips
    )
    LEFT JOIN dated_trips USING (trip_date)
    GROUP BY trip_date
),
rides AS (
    SELECT *,
        6371.009 * sqrt(pow(radians(end_lat - start_lat), 2)
            + pow(cos(radians((start_lat + end_lat) / 2)) * radians(end_lon - start_lon), 2)) AS km,
        floor(100 * start_lat)::BIGINT || ':' || floor(100 * start_lon)::BIGINT AS start_cell,
        floor(100 * end_lat)::BIGINT || ':' || floor(100 * end_lon)::BIGINT AS end_cell
    FROM (
        SELECT file_name,
            numbers[3] AS start_lat, numbers[4] AS start_lon, numbers[6] AS end_lat, numbers[7] AS end_lon
        FROM line_fields
        WHERE kind = 'ride'
    )
    WHERE COLUMNS(*) IS NOT NULL
)
