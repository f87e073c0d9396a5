SELECT date_id, film_id, review_id, coalesce(own_class, 0) AS review_sentiment_class
FROM unscored_film_facts LEFT JOIN (
    SELECT id AS review_id, own_class
    FROM scored_reviews
    WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at::DATE DESC, own_class DESC) = 1
) USING (review_id)
