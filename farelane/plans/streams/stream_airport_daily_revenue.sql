SELECT trip_date, count(*) AS trips, sum(fare) AS revenue
FROM dated_trips
GROUP BY trip_date
