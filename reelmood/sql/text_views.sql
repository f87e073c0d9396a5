-- Tokens, word-model scores and the fitted vocabulary.
review_tokens AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no,
           regexp_extract_all(lower(coalesce(content, '')),
                              '[^ !"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]+') AS tokens
    FROM reviews
),
review_words AS (
    SELECT row_no, len(tokens) AS token_count,
           unnest(tokens) AS word, unnest(range(len(tokens))) AS place
    FROM review_tokens
),
review_lookups AS (
    SELECT row_no,
           list(coalesce(token_id, 1) ORDER BY place) AS token_ids,
           count(*) - count(token_id) AS unknown_tokens,
           sum(weight) FILTER (place >= token_count - 500) AS score,
           sum(weight) FILTER (place >= token_count - 30) AS short_score
    FROM review_words LEFT JOIN model_words USING (word)
    GROUP BY row_no
),
scored_reviews AS (
    SELECT id, movie_id, content, fetched_at,
           coalesce(token_ids, []) AS token_ids,
           coalesce(unknown_tokens, 0)::INT AS unknown_tokens,
           coalesce(score, 0)::BIGINT AS score,
           CASE WHEN score < 0 THEN -1 ELSE 1 END AS own_class,
           CASE WHEN short_score < 0 THEN -1 ELSE 1 END AS short_class
    FROM review_tokens LEFT JOIN review_lookups USING (row_no)
),
corpus_tokens AS (
    SELECT row_id, sentiment,
           regexp_extract_all(lower(coalesce(text, '')),
                              '[^ !"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]+') AS tokens
    FROM labelled_reviews
),
corpus_words AS (
    SELECT row_id, len(tokens) AS token_count,
           unnest(tokens) AS word, unnest(range(len(tokens))) AS place
    FROM corpus_tokens
),
ranked_words AS (
    SELECT word, count(*) AS frequency,
           (1 + row_number() OVER (ORDER BY count(*) DESC, min([row_id, place])))::INT AS token_id
    FROM corpus_words
    GROUP BY word
)
