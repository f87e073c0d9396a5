WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER thirteen AS passage, count(*) OVER thirteen AS width
    FROM words
    WINDOW thirteen AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), copied AS (
    SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_copy
    FROM passages
), judged AS (
    SELECT *, bool_or(starts_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
                  AS removed
    FROM copied
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
