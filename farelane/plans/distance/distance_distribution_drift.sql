WITH pairs AS (
    SELECT file_name, lag(file_name) OVER by_name AS previous_file,
        count(*) AS n, lag(count(*)) OVER by_name AS previous_n
    FROM rides
    GROUP BY file_name
    WINDOW by_name AS (ORDER BY file_name)
),
gaps AS (
    SELECT pairs.*,
        count(*) FILTER (rides.file_name = pairs.file_name) OVER up_to / n
            - count(*) FILTER (rides.file_name = previous_file) OVER up_to / previous_n AS gap
    FROM pairs
    JOIN rides ON rides.file_name IN (pairs.file_name, previous_file)
    WHERE previous_file IS NOT NULL
    WINDOW up_to AS (PARTITION BY pairs.file_name ORDER BY round(km, 3))
)
SELECT file_name, previous_file, n, previous_n, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY ALL
