WITH corners AS (
    SELECT taxi_id, date_trunc('minute', start_ts) AS clock_minute,
        min(start_lat) AS south, min(start_lon) AS west, max(start_lat) AS north, max(start_lon) AS east,
        6371.009 * sqrt(pow(radians(north - south), 2)
            + pow(cos(radians((south + north) / 2)) * radians(east - west), 2)) > 200 / 60 AS conflicts
    FROM segments
    WHERE steady
    GROUP BY taxi_id, clock_minute
)
SELECT taxi_id, count(*) AS active_minutes, count(*) FILTER (conflicts) AS conflict_minutes,
    min(clock_minute) FILTER (conflicts) AS first_conflict,
    max(clock_minute) FILTER (conflicts) AS last_conflict
FROM corners
GROUP BY taxi_id
HAVING bool_or(conflicts)
