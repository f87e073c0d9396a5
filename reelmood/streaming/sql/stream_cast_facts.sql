SELECT date_id, cast_id, id AS review_id, own_class AS review_sentiment_class
FROM dim_cast JOIN dim_films USING (film_id) JOIN scored_reviews ON film_id = movie_id::VARCHAR
