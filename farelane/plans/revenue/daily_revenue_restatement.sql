SELECT start_ts::DATE AS trip_date,
    count(*) FILTER (variant = 'soon_after_end') AS first_trips,
    coalesce(sum(fare) FILTER (variant = 'soon_after_end'), 0) AS first_revenue,
    count(*) FILTER (variant = 'end') AS final_trips,
    coalesce(sum(fare) FILTER (variant = 'end'), 0) AS final_revenue,
    first_trips <> final_trips OR abs(first_revenue - final_revenue) > 0.005 AS restated
FROM variant_trips
WHERE variant IN ('soon_after_end', 'end') AND airport_trip AND straight_km > 0
GROUP BY trip_date
