SELECT review_id, film_id, text FROM dim_reviews
