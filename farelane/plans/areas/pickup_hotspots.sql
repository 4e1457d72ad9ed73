WITH counts AS (
    SELECT hour(end_ts)::INTEGER AS day_hour, end_cell AS cell,
        count(*) FILTER (pickup) AS pickups, count(*) FILTER (dropoff) AS dropoffs
    FROM segments
    GROUP BY day_hour, cell
)
SELECT day_hour,
    row_number() OVER (PARTITION BY day_hour ORDER BY pickups DESC, cell)::INTEGER AS rank_no,
    cell, pickups, dropoffs, pickups / sum(pickups) OVER (PARTITION BY day_hour) AS hour_share
FROM counts
WHERE pickups > 0
QUALIFY rank_no <= 10
