WITH matched AS (
    SELECT d.end_cell AS cell, epoch(p.end_ts - d.end_ts) AS wait,
        6371.009 * sqrt(pow(radians(p.end_lat - d.end_lat), 2)
            + pow(cos(radians((d.end_lat + p.end_lat) / 2)) * radians(p.end_lon - d.end_lon), 2)) AS km
    FROM (FROM segments WHERE dropoff) AS d
    LEFT JOIN (FROM segments WHERE pickup) AS p
        ON p.taxi_id = d.taxi_id AND p.end_ts > d.end_ts AND p.end_ts <= d.end_ts + INTERVAL 4 HOUR
    QUALIFY row_number() OVER (PARTITION BY d.segment_id ORDER BY p.end_ts, p.segment_id) = 1
)
SELECT cell, count(*) AS dropoffs, count(wait) AS rehired,
    list_sort(list(wait))[(count(wait) + 1) // 2] AS median_wait_seconds,
    list_sort(list(km))[(count(wait) + 1) // 2] AS median_km
FROM matched
GROUP BY cell
