WITH by_day AS (
    SELECT *, count(DISTINCT taxi_id) OVER (PARTITION BY start_cell, end_cell, trip_date) >= 5 AS daily
    FROM filed_trips
    WHERE paid
),
by_month AS (
    SELECT *, count(DISTINCT taxi_id) OVER (PARTITION BY start_cell, end_cell, trip_month) >= 5 AS monthly
    FROM by_day
    WHERE NOT daily
),
placed AS (
    SELECT 'day' AS grain, strftime(start_ts, '%Y-%m-%d') AS period, * FROM by_day WHERE daily
    UNION ALL BY NAME
    SELECT 'month' AS grain, trip_month AS period, * FROM by_month WHERE monthly
    UNION ALL BY NAME
    SELECT 'year' AS grain, strftime(start_ts, '%Y') AS period, * FROM by_month WHERE NOT monthly
)
SELECT grain, period, start_cell AS from_cell, end_cell AS to_cell,
    count(*) AS trips, count(DISTINCT taxi_id) AS taxis, sum(fare) AS revenue
FROM placed
GROUP BY grain, period, from_cell, to_cell
HAVING taxis >= 5
