-- Per document, its words that lie in a window of 13 words of an item, or in a whole shorter item.
-- uses: corpus_words
WITH ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY kind, id, version ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS words
    FROM corpus_words
),
occurrences AS (
    SELECT d.id AS doc_id, i.id::VARCHAR AS item, d.place + unnest(range(len(i.words))) AS place
    FROM ahead d
    JOIN ahead i ON d.word = i.word AND d.words[1:len(i.words)] = i.words
    WHERE d.kind = 'document' AND i.kind = 'item' AND len(i.words) = least(i.n_words, 13)
),
counts AS (
    SELECT
        doc_id,
        (SELECT count(*) FROM corpus_words WHERE kind = 'document' AND id = doc_id) AS n_words,
        count(DISTINCT place) AS n_hit,
        count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM documents
    LEFT JOIN occurrences USING (doc_id)
    GROUP BY doc_id
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counts
