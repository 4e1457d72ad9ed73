SELECT trip_id, taxi_id, start_ts, end_ts, segments, straight_km, too_fast, near_airport
FROM trips
WHERE is_full
