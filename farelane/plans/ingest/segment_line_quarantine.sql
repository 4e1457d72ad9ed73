SELECT line_id, file_name,
    CASE WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN field_count < 9 THEN 'too_few_fields'
        WHEN taxi_id IS NULL THEN 'bad_id'
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN start_lat IS NULL OR start_lon IS NULL OR end_lat IS NULL OR end_lon IS NULL THEN 'bad_number'
        WHEN is_full IS NULL THEN 'bad_status' END AS reason,
    raw_line
FROM read_segment_lines
WHERE reason IS NOT NULL
