SELECT trip_date, trips, revenue,
    avg(revenue) OVER (ORDER BY trip_date ROWS 6 PRECEDING) AS avg_7d,
    sum(revenue) OVER (PARTITION BY date_trunc('month', trip_date) ORDER BY trip_date) AS month_to_date,
    lag(revenue, 7) OVER (ORDER BY trip_date) AS week_before
FROM daily_series
