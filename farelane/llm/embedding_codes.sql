-- Codes of 16 parts with 64 entries each, after two steps of k-means on a grid of 1/256, for vectors of one length.
WITH vectors AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS steps,
        row_number() OVER (ORDER BY vec_id) - 1 AS place
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
cells AS MATERIALIZED (
    SELECT place, i // (len(steps) // 16) AS part, i, steps[i + 1] AS x
    FROM (SELECT *, unnest(range(len(steps))) AS i FROM vectors)
),
first_books AS (SELECT i, place AS entry, x AS y FROM cells WHERE place < 64),
first_choices AS (
    SELECT place, part, entry FROM cells JOIN first_books USING (i) GROUP BY place, part, entry
    QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY sum((x - y) * (x - y)), entry) = 1
),
first_means AS (
    SELECT i, entry, floor(sum(x) / count(*))::BIGINT AS mean
    FROM cells JOIN first_choices USING (place, part) GROUP BY ALL
),
second_books AS MATERIALIZED (
    SELECT i, entry, coalesce(mean, y) AS y FROM first_books LEFT JOIN first_means USING (i, entry)
),
second_choices AS (
    SELECT place, part, entry FROM cells JOIN second_books USING (i) GROUP BY place, part, entry
    QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY sum((x - y) * (x - y)), entry) = 1
),
second_means AS (
    SELECT i, entry, floor(sum(x) / count(*))::BIGINT AS mean
    FROM cells JOIN second_choices USING (place, part) GROUP BY ALL
),
books AS MATERIALIZED (
    SELECT i, entry, coalesce(mean, y) AS y FROM second_books LEFT JOIN second_means USING (i, entry)
),
choices AS (
    SELECT place, part, entry, sum((x - y) * (x - y)) AS distance
    FROM cells JOIN books USING (i) GROUP BY place, part, entry
    QUALIFY row_number() OVER (PARTITION BY place, part ORDER BY distance, entry) = 1
),
codes AS (
    SELECT place, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM choices GROUP BY place
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(y::VARCHAR, ',' ORDER BY part, entry, i))
     FROM books JOIN (SELECT DISTINCT i, part FROM cells) USING (i)) AS codebooks_sha256
FROM vectors JOIN codes USING (place)
