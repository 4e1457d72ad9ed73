SELECT feed.taxi_id, count(*) AS row_count, count(*) - count(s.km) AS unusable,
    count(*) FILTER (s.too_fast) AS too_fast,
    count(*) FILTER (s.secs = 0) AS zero_time,
    count(*) FILTER (s.secs < 0) AS negative_time,
    count(*) FILTER (s.start_lat = s.end_lat AND s.start_lon = s.end_lon) AS stationary,
    count(s.km) FILTER (s.end_status IS NULL OR s.end_status NOT IN ('E', 'M')) AS odd_status
FROM feed
LEFT JOIN segments AS s USING (segment_id)
GROUP BY feed.taxi_id
