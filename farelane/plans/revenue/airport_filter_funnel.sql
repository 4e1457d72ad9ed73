WITH stages(stage_no, stage, remaining, revenue) AS (
    SELECT 1, 'read', count(*), NULL FROM trip_lines
    UNION ALL SELECT 2, 'valid', count(*), coalesce(sum(fare), 0) FROM filed_trips
    UNION ALL SELECT 3, 'full', count(*), coalesce(sum(fare), 0) FROM filed_trips WHERE is_full
    UNION ALL SELECT 4, 'not_too_fast', count(*), coalesce(sum(fare), 0) FROM filed_trips WHERE paid
    UNION ALL SELECT 5, 'near_airport', count(*), coalesce(sum(fare), 0) FROM filed_trips WHERE airport_trip
    UNION ALL SELECT 6, 'moved', count(*), coalesce(sum(fare), 0) FROM dated_trips
)
SELECT stage_no, stage, remaining,
    coalesce(lag(remaining) OVER (ORDER BY stage_no) - remaining, 0) AS removed, revenue
FROM stages
