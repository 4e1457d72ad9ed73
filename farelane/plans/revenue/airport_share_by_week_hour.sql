SELECT isodow(start_ts)::INTEGER AS week_day, hour(start_ts)::INTEGER AS start_hour,
    count(*) AS trips, sum(fare) AS revenue,
    count(*) FILTER (near_airport) AS airport_trips,
    coalesce(sum(fare) FILTER (near_airport), 0) AS airport_revenue,
    airport_revenue / revenue AS airport_share
FROM filed_trips
WHERE paid
GROUP BY week_day, start_hour
