WITH arrivals AS (
    SELECT end_ts::DATE AS end_date, (epoch_us(received_at) - epoch_us(end_ts)) / 1e6 AS delay,
        EXISTS (
            SELECT 1 FROM segments AS other
            WHERE other.taxi_id = s.taxi_id AND other.end_ts > s.end_ts AND other.received_at < s.received_at
        ) AS is_overtaken
    FROM segments AS s
)
SELECT end_date, count(*) AS segments,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay, count(*) FILTER (is_overtaken) AS overtaken
FROM arrivals
GROUP BY end_date
