-- The words of each document and benchmark item, with A-Z lower-cased and counted from 0.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT kind, id, md5(text) AS version, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
)
SELECT
    kind, id, version, len(words) AS n_words,
    unnest(range(len(words))) AS place, unnest(words) AS word
FROM split
