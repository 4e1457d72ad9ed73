SELECT first(segment_id ORDER BY received_at, segment_id) AS segment_id, taxi_id,
    min(received_at) AS received_at, count(*) AS copies, max(received_at) AS last_received_at
FROM feed
GROUP BY taxi_id, start_ts, start_lat, start_lon, start_status, end_ts, end_lat, end_lon, end_status
