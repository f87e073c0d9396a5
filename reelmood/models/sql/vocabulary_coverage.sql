WITH all_texts AS (
    SELECT 'labelled_reviews' AS corpus, tokens AS words FROM corpus_tokens
    UNION ALL
    SELECT 'reviews', tokens FROM review_tokens
),
unknown AS (
    SELECT corpus, count(*) AS occurrences, count(DISTINCT word) AS different
    FROM (SELECT corpus, unnest(words) AS word FROM all_texts) ANTI JOIN model_words USING (word)
    GROUP BY corpus
)
SELECT corpus, count(words) AS texts, count(*) FILTER (len(words) = 0) AS empty_texts,
       coalesce(sum(len(words)), 0)::BIGINT AS tokens,
       coalesce(min(occurrences), 0) AS unknown_tokens,
       coalesce(min(different), 0) AS unknown_words,
       unknown_tokens / nullif(tokens, 0) AS unknown_share,
       count(*) FILTER (len(words) > 30) AS texts_over_30,
       count(*) FILTER (len(words) > 500) AS texts_over_500
FROM (SELECT unnest(['labelled_reviews', 'reviews']) AS corpus)
LEFT JOIN all_texts USING (corpus)
LEFT JOIN unknown USING (corpus)
GROUP BY corpus
