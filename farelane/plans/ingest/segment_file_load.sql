SELECT file_name, taxi_id, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon, is_full,
    start_ts::DATE AS start_date
FROM filed_segments
