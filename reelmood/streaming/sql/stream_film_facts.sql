SELECT date_id, film_id, id AS review_id, own_class AS review_sentiment_class
FROM scored_reviews JOIN dim_films ON film_id = movie_id::VARCHAR
