WITH bins AS (
    SELECT bin_no, count(km) AS n
    FROM (SELECT unnest(range(101))::INTEGER AS bin_no)
    LEFT JOIN rides ON least(floor(2 * km), 100) = bin_no
    GROUP BY bin_no
)
SELECT bin_no, bin_no / 2 AS from_km, n, n / sum(n) OVER () AS share,
    sum(n) OVER (ORDER BY bin_no) / sum(n) OVER () AS cumulative_share
FROM bins
QUALIFY sum(n) OVER () > 0
