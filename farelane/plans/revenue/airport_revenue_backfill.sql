SELECT line.file_name, count(*) AS line_count, count(*) - count(fare) AS dropped,
    count(*) FILTER (airport_trip) AS trip_count,
    coalesce(sum(fare) FILTER (airport_trip), 0) AS revenue
FROM trip_lines AS line
LEFT JOIN filed_trips USING (line_id)
GROUP BY line.file_name
