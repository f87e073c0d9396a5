SELECT row_id, list_resize(coalesce(ids, []), 500, 0) AS features, sentiment AS label
FROM labelled_reviews LEFT JOIN (
    SELECT row_id, list(CASE WHEN token_id < 10000 THEN token_id ELSE 1 END ORDER BY place) AS ids
    FROM corpus_words JOIN ranked_words USING (word)
    WHERE place >= token_count - 500
    GROUP BY row_id
) USING (row_id)
WHERE sentiment IN (0, 1)
