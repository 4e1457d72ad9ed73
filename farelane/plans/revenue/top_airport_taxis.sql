SELECT trip_month,
    row_number() OVER (PARTITION BY trip_month ORDER BY round(sum(fare), 4) DESC, taxi_id)::INTEGER
        AS rank_no,
    taxi_id, count(*) AS trips, sum(fare) AS revenue,
    sum(fare) / sum(sum(fare)) OVER (PARTITION BY trip_month) AS month_share
FROM dated_trips
GROUP BY trip_month, taxi_id
QUALIFY rank_no <= 10
