SELECT release_date AS date_id, movie_id::VARCHAR AS film_id, review.id AS review_id,
       own_class AS review_sentiment_class, greatest(film.fetched_at, review.fetched_at) AS ready_at,
       film.fetched_at > review.fetched_at AS waited
FROM scored_reviews AS review JOIN dated_films AS film ON film.id = movie_id
