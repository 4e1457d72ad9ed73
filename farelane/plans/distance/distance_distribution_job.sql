SELECT round(km, 6) AS distance_km, count(*) AS n
FROM rides
GROUP BY distance_km
