-- Per document, the places where it names a family of licenses.
-- uses: corpus_words
WITH phrases (label, phrase) AS (
    VALUES
        ('gpl', 'gnu general public license'), ('apache', 'apache license'),
        ('cc-by', 'cc by'), ('mit', 'mit license')
),
ahead AS (
    SELECT id AS doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS words
    FROM corpus_words
    WHERE kind = 'document'
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents
LEFT JOIN ahead USING (doc_id)
LEFT JOIN phrases ON starts_with(words || ' ', phrase || ' ')
GROUP BY doc_id
