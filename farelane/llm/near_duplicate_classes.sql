WITH RECURSIVE worded AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS document,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
runs AS (
    SELECT document, position, total,
        string_agg(word, ' ') OVER (PARTITION BY document ORDER BY position ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
            AS shingle
    FROM (
        SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS total
        FROM worded
    )
),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY document) AS size
    FROM (SELECT DISTINCT document, shingle FROM runs WHERE position = 1 OR position + 3 <= total)
),
links AS MATERIALIZED (
    SELECT a.document, b.document AS partner
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.document <> b.document
    GROUP BY a.document, b.document, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(document, id) AS (
    SELECT document, doc_id FROM worded
    UNION
    SELECT partner, id FROM reached JOIN links USING (document)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.document = worded.document) AS n_shingles,
    (SELECT min(id) FROM reached WHERE reached.document = worded.document) AS component_id,
    (SELECT count(*) FROM links WHERE links.document = worded.document) AS n_links
FROM worded
