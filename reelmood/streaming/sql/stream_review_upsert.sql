SELECT id AS review_id, movie_id, fetched_at, own_class AS review_sentiment_class, times_seen
FROM current_reviews
