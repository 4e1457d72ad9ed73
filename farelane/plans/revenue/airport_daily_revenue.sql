SELECT start_ts::DATE AS trip_date, count(*) AS trips, sum(fare) AS revenue
FROM trips
WHERE airport_trip AND straight_km > 0
GROUP BY trip_date
