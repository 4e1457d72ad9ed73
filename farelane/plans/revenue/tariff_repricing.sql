WITH plans AS (
    SELECT plan_name,
        list({valid_from: valid_from, flag_drop: flag_drop, per_km: per_km}
            ORDER BY valid_from DESC, tariff_id DESC) AS versions
    FROM tariffs
    WHERE valid_from IS NOT NULL AND isfinite(flag_drop) AND isfinite(per_km)
    GROUP BY plan_name
),
in_force AS (
    SELECT plan.plan_name, trip_month, fare, km,
        [v FOR v IN plan.versions IF v.valid_from <= trip_date][1] AS rates
    FROM (SELECT *, unnest((SELECT list(plans) FROM plans)) AS plan FROM filed_trips WHERE airport_trip)
)
SELECT plan_name, trip_month, count(rates) AS priced_trips, count(*) - count(rates) AS unpriced_trips,
    coalesce(sum(rates.flag_drop + rates.per_km * km), 0) AS revenue,
    coalesce(sum(fare) FILTER (rates IS NOT NULL), 0) AS base_revenue
FROM in_force
GROUP BY plan_name, trip_month
