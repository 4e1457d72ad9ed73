SELECT sum(fare) AS total_revenue, count(*) AS trip_count
FROM filed_trips
WHERE airport_trip
HAVING count(*) > 0
