SELECT trip_id, t.taxi_id, t.start_ts::DATE AS trip_date, t.fare,
    list_prepend(t.start_lat, list(m.end_lat ORDER BY place)) AS lats,
    list_prepend(t.start_lon, list(m.end_lon ORDER BY place)) AS lons
FROM trips AS t
JOIN trip_members AS m USING (trip_id)
WHERE airport_trip
GROUP BY trip_id, t.taxi_id, t.start_ts, t.fare, t.start_lat, t.start_lon
