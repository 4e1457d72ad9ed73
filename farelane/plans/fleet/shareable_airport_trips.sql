WITH leaving AS (SELECT * FROM filed_trips WHERE paid AND starts_at_airport AND NOT ends_at_airport),
matches AS (
    SELECT a.line_id, b.line_id AS other_id, abs(epoch(a.start_ts - b.start_ts))::BIGINT AS apart
    FROM leaving AS a
    JOIN leaving AS b
        ON b.start_ts BETWEEN a.start_ts - INTERVAL 15 MINUTE AND a.start_ts + INTERVAL 15 MINUTE
    WHERE a.taxi_id <> b.taxi_id
        AND 6371.009 * sqrt(pow(radians(b.end_lat - a.end_lat), 2)
            + pow(cos(radians((a.end_lat + b.end_lat) / 2)) * radians(b.end_lon - a.end_lon), 2)) <= 2
)
SELECT line_id, count(other_id) AS partners,
    first(other_id ORDER BY apart, other_id) AS partner_line_id, min(apart) AS seconds_apart
FROM leaving
LEFT JOIN matches USING (line_id)
GROUP BY line_id
