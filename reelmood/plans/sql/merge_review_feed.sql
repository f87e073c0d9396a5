WITH changes AS (
    SELECT id AS review_id, movie_id::VARCHAR AS film_id, own_class
    FROM scored_feed_reviews
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
)
SELECT date_id, film_id, review_id, review_sentiment_class, 'stored' AS origin
FROM film_facts ANTI JOIN changes USING (review_id)
UNION ALL
SELECT date_id, film_id, review_id, own_class, 'feed' FROM changes JOIN dim_films USING (film_id)
