WITH judged AS (
    SELECT today.trip_date, today.revenue, list_sort(list(earlier.revenue))[4] AS usual_revenue
    FROM daily_series AS today
    JOIN daily_series AS earlier ON today.trip_date - earlier.trip_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY today.trip_date, today.revenue
    HAVING count(*) = 8
)
SELECT *, if(revenue > usual_revenue, 'high', 'low') AS kind
FROM judged
WHERE usual_revenue <> 0 AND (revenue > 2 * usual_revenue OR revenue < usual_revenue / 2)
