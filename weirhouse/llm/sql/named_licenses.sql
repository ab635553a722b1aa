WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public' AND lead(word, 2) OVER onwards = 'license' THEN 'gpl'
    END AS label
    FROM numbered
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
