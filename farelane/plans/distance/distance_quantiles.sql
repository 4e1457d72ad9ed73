SELECT file_name, count(*) AS n, avg(km) AS mean_km,
    list_sort(list(km))[(25 * count(*) + 99) // 100] AS p25_km,
    list_sort(list(km))[(50 * count(*) + 99) // 100] AS p50_km,
    list_sort(list(km))[(75 * count(*) + 99) // 100] AS p75_km,
    list_sort(list(km))[(90 * count(*) + 99) // 100] AS p90_km,
    list_sort(list(km))[(99 * count(*) + 99) // 100] AS p99_km,
    max(km) AS max_km
FROM rides
GROUP BY ROLLUP (file_name)
HAVING count(*) > 0
