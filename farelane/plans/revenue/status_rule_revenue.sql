SELECT status_rule, coalesce(sum(segments), 0)::BIGINT AS full_segments, count(trip_id) AS full_trips,
    count(*) FILTER (airport_trip) AS airport_trips,
    coalesce(sum(fare) FILTER (airport_trip), 0) AS revenue
FROM (SELECT unnest(['end', 'start', 'either', 'both']) AS status_rule)
LEFT JOIN variant_trips ON variant = status_rule AND is_full
GROUP BY status_rule
