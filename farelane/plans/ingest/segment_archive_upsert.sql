SELECT taxi_id, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon, is_full, received_at, origin
FROM (
    SELECT *, 'feed' AS origin, segment_id AS source_id FROM segments
    UNION ALL BY NAME
    SELECT *, 'file' AS origin, line_id AS source_id FROM filed_segments
)
QUALIFY row_number() OVER (
    PARTITION BY taxi_id, start_ts, start_lat, start_lon
    ORDER BY received_at DESC, origin = 'file' DESC, source_id DESC) = 1
