SELECT grain, period, count(*) AS trips, count(DISTINCT taxi_id) AS taxis, sum(fare) AS revenue
FROM (
    SELECT taxi_id, fare, unnest(['day', 'month', 'year', 'all']) AS grain,
        unnest([strftime(start_ts, '%Y-%m-%d'), trip_month, strftime(start_ts, '%Y'), 'all']) AS period
    FROM dated_trips
)
GROUP BY grain, period
