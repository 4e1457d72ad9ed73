WITH RECURSIVE touching AS (
    SELECT unnest([a.segment_id, b.segment_id]) AS here, unnest([b.segment_id, a.segment_id]) AS there
    FROM segments AS a
    JOIN segments AS b
        ON a.taxi_id = b.taxi_id AND a.is_full = b.is_full
        AND a.end_lat = b.start_lat AND a.end_lon = b.start_lon
),
reached(segment_id, origin) AS (
    SELECT segment_id, segment_id FROM segments
    UNION
    SELECT there, origin FROM reached JOIN touching ON here = segment_id WHERE origin < there
)
SELECT segment_id, taxi_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
JOIN segments USING (segment_id)
GROUP BY segment_id, taxi_id
