SELECT trip_id, taxi_id, start_ts, straight_km, fare,
    CASE WHEN starts_at_airport AND ends_at_airport THEN 'within'
        WHEN starts_at_airport THEN 'from'
        WHEN ends_at_airport THEN 'to'
        ELSE 'passing' END AS direction
FROM trips
WHERE airport_trip
