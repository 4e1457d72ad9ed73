SELECT segment_id, taxi_id, km, secs / 3600 AS "hours", km / nullif(secs / 3600, 0) AS speed_kmh,
    is_full, too_fast, near_airport
FROM segments
