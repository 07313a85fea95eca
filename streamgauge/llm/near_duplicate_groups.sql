WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
words AS (
    SELECT
        doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM split
),
shingles AS (
    SELECT DISTINCT
        doc_id, concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT x.doc_id, y.doc_id AS other, 2 * count(*) = x.n_shingles + y.n_shingles AS is_same
    FROM sized AS x JOIN sized AS y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 90 * (x.n_shingles + y.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = node
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(node) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce((SELECT min(other) FROM links WHERE links.doc_id = sizes.doc_id AND is_same), doc_id)
        AS same_set_id
FROM sizes
