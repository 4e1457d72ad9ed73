SELECT trip_date, fare AS revenue
FROM dated_trips
