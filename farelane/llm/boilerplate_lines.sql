WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text FROM documents
),
split AS (
    SELECT doc_id, text, row_number() OVER (ORDER BY doc_id, text) AS document, string_split(text, chr(10)) AS lines
    FROM (SELECT DISTINCT * FROM texts)
),
lines AS (
    SELECT document, position, line,
        translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key
    FROM (SELECT document, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split)
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT document) OVER (PARTITION BY key) >= 10 AS dropped FROM lines
),
cleaned AS (
    SELECT document, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY document
)
SELECT texts.doc_id, n_lines, n_dropped, kept_sha256
FROM texts
JOIN split ON texts.doc_id IS NOT DISTINCT FROM split.doc_id AND texts.text = split.text
JOIN cleaned USING (document)
