SELECT floor(10 * km)::BIGINT AS bin_no, count(*) AS n
FROM rides
GROUP BY bin_no
