SELECT taxi_id, segment_id, end_ts AS seen_at, end_lat AS lat, end_lon AS lon, is_full,
    ends_at_airport AS at_airport, count(*) OVER (PARTITION BY taxi_id) AS segments
FROM segments
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY end_ts DESC, segment_id DESC) = 1
