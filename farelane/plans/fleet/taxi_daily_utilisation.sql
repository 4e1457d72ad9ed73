WITH parts AS (
    SELECT taxi_id, is_full, work_date,
        (epoch_us(least(end_ts, work_date + INTERVAL 1 DAY))
            - epoch_us(greatest(start_ts, work_date::TIMESTAMP))) / 1e6 AS part_secs,
        km * part_secs / secs AS part_km
    FROM (
        SELECT *, unnest(list_distinct([start_ts::DATE, end_ts::DATE])) AS work_date
        FROM segments
        WHERE steady
    )
)
SELECT taxi_id, work_date,
    coalesce(sum(part_secs) FILTER (is_full), 0) / 3600 AS full_hours,
    coalesce(sum(part_secs) FILTER (NOT is_full), 0) / 3600 AS empty_hours,
    coalesce(sum(part_km) FILTER (is_full), 0) AS full_km,
    coalesce(sum(part_km) FILTER (NOT is_full), 0) AS empty_km,
    full_hours / (full_hours + empty_hours) AS occupancy
FROM parts
WHERE part_secs > 0
GROUP BY taxi_id, work_date
