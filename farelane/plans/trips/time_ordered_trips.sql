SELECT trip_id, taxi_id, is_full, start_ts, start_lat, start_lon, end_ts, end_lat, end_lon,
    segments, "hours", path_km, straight_km, too_fast, near_airport
FROM trips
