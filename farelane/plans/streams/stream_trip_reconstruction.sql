SELECT trip_id, taxi_id, start_ts, end_ts, segments, too_fast, near_airport,
    CASE WHEN NOT too_fast THEN fare END AS fare
FROM variant_trips
WHERE variant = 'soon_after_start' AND is_full
