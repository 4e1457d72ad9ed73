SELECT DISTINCT taxi_id, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon, is_full
FROM filed_segments
