WITH busy AS (
    SELECT taxi_id, start_ts, end_ts,
        unnest(list_distinct([date_trunc('hour', start_ts), date_trunc('hour', end_ts)])) AS hour_start
    FROM segments
    WHERE steady AND is_full
),
instants AS (
    SELECT instant, date_trunc('hour', instant) AS hour_start,
        epoch(lead(instant) OVER (ORDER BY instant) - instant) AS lasts
    FROM (SELECT DISTINCT unnest([start_ts, end_ts, hour_start]) AS instant FROM busy)
),
levels AS (
    SELECT hour_start, instant, lasts, count(DISTINCT taxi_id) AS taxis
    FROM instants
    JOIN busy USING (hour_start)
    WHERE start_ts <= instant AND instant < end_ts
    GROUP BY ALL
)
SELECT hour_start, max(taxis) AS peak_taxis, first(instant ORDER BY taxis DESC, instant) AS peak_at,
    sum(taxis * lasts) / 3600 AS mean_taxis
FROM levels
GROUP BY hour_start
