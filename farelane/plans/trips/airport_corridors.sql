WITH visited AS (
    SELECT trip_id, 0 AS place, start_cell AS cell FROM trips
    UNION ALL
    SELECT trip_id, place, end_cell FROM trip_members
),
entered AS (
    SELECT * FROM visited QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY trip_id ORDER BY place)
),
corridors AS (
    SELECT DISTINCT trip_id, cell AS first_cell,
        lead(cell) OVER route AS second_cell, lead(cell, 2) OVER route AS third_cell
    FROM entered
    WINDOW route AS (PARTITION BY trip_id ORDER BY place)
)
SELECT first_cell, second_cell, third_cell,
    count(*) AS trips, count(DISTINCT taxi_id) AS taxis, sum(fare) AS revenue
FROM corridors
JOIN trips USING (trip_id)
WHERE airport_trip AND third_cell IS NOT NULL
GROUP BY first_cell, second_cell, third_cell
HAVING 100 * count(*) >= (SELECT count(*) FROM trips WHERE airport_trip)
