WITH stretches AS (
    SELECT trip_id, end_lat - start_lat AS north, end_lon - start_lon AS east,
        37.62131 - start_lat AS to_north, -122.37896 - start_lon AS to_east,
        CASE WHEN north = 0 AND east = 0 THEN 0
            ELSE least(1, greatest(0, (to_north * north + to_east * east) / (north * north + east * east)))
            END AS along,
        sqrt(pow(to_north - along * north, 2) + pow(to_east - along * east, 2)) AS distance
    FROM trip_members
),
full_trips AS (
    SELECT *, trip_id IN (SELECT trip_id FROM stretches WHERE distance <= 1 / 111) AS near_on_stretch
    FROM trips
    WHERE is_full
)
SELECT fast_rule, near_rule, measure, count(trip_id) AS trip_count,
    coalesce(sum(3.25 + 1.79 * if(measure = 'path', path_km, straight_km)), 0) AS revenue
FROM (
    SELECT *, unnest(['straight', 'path']) AS measure
    FROM (SELECT *, unnest(['line', 'stretch']) AS near_rule FROM (SELECT unnest(['all', 'any']) AS fast_rule))
)
LEFT JOIN full_trips
    ON NOT if(fast_rule = 'all', too_fast, ever_too_fast)
    AND if(near_rule = 'line', near_airport, near_on_stretch)
GROUP BY fast_rule, near_rule, measure
