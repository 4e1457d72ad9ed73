WITH all_lines AS (
    SELECT file_name, count(*) AS line_count, count(*) - count(DISTINCT raw_line) AS repeats
    FROM trip_end_lines
    GROUP BY file_name
)
SELECT file_name, line_count, line_count - count(km) AS invalid, repeats,
    count(*) FILTER (greatest(abs(start_lat), abs(end_lat)) > 90
        OR greatest(abs(start_lon), abs(end_lon)) > 180) AS off_globe,
    count(*) FILTER (start_lat = 0 AND start_lon = 0 OR end_lat = 0 AND end_lon = 0) AS zero_point,
    count(*) FILTER (start_lat = end_lat AND start_lon = end_lon) AS no_move,
    invalid = 0 AS passes
FROM all_lines
LEFT JOIN rides USING (file_name)
GROUP BY file_name, line_count, repeats
