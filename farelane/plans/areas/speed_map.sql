WITH samples AS (
    SELECT start_cell AS cell, hour(start_ts)::INTEGER AS start_hour, km, secs, km / (secs / 3600) AS kmh
    FROM segments
    WHERE steady AND is_full
),
free_flow AS (
    SELECT cell, list_sort(list(kmh))[(85 * count(*) + 99) // 100] AS free_flow_kmh
    FROM samples
    GROUP BY cell
)
SELECT cell, start_hour, count(*) AS segments, sum(km) / (sum(secs) / 3600) AS mean_kmh,
    list_sort(list(kmh))[(count(*) + 1) // 2] AS median_kmh, free_flow_kmh
FROM samples
JOIN free_flow USING (cell)
GROUP BY cell, start_hour, free_flow_kmh
