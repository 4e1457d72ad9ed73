SELECT time_bucket(INTERVAL 15 MINUTE, end_ts) - to_minutes(earlier) AS window_start,
    count(*) AS segments, count(DISTINCT taxi_id) AS taxis,
    count(*) FILTER (pickup) AS pickups, count(*) FILTER (dropoff) AS dropoffs
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM segments)
WHERE ends_at_airport AND received_at <= end_ts + INTERVAL 1 HOUR
GROUP BY window_start
