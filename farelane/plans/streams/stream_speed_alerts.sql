WITH marked AS (
    SELECT taxi_id, end_ts, km,
        end_ts > lag(end_ts) OVER (PARTITION BY taxi_id ORDER BY end_ts) + INTERVAL 10 MINUTE AS after_gap
    FROM segments
    WHERE too_fast AND received_at <= end_ts + INTERVAL 1 HOUR
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY taxi_id ORDER BY end_ts) AS burst_no
    FROM marked
)
SELECT taxi_id, min(end_ts) AS first_at, max(end_ts) AS last_at, count(*) AS segments, max(km) AS max_km
FROM numbered
GROUP BY taxi_id, burst_no
HAVING count(*) >= 2
