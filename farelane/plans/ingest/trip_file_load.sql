SELECT file_name, taxi_id, "hours", start_lat, start_lon, end_lat, end_lon,
    is_full, too_fast, near_airport, start_ts, km AS straight_km, trip_month
FROM filed_trips
