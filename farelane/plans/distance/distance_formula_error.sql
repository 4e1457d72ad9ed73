WITH measured AS (
    SELECT km,
        2 * 6371.009 * asin(sqrt(least(1, pow(sin(radians(end_lat - start_lat) / 2), 2)
            + cos(radians(start_lat)) * cos(radians(end_lat))
                * pow(sin(radians(end_lon - start_lon) / 2), 2)))) AS arc_km
    FROM rides
    WHERE greatest(abs(start_lat), abs(end_lat)) <= 90 AND greatest(abs(start_lon), abs(end_lon)) <= 180
)
SELECT list_max([edge FOR edge IN [0, 1, 10, 100, 1000] IF km >= edge]) AS band_from_km,
    count(*) AS rides, sum(km) AS flat_km, sum(arc_km) AS sphere_km,
    count(*) FILTER (abs(km - arc_km) > 0.001) AS off_rides
FROM measured
GROUP BY band_from_km
