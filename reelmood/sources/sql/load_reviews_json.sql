SELECT author, content, id, url, movie_id FROM feed_reviews
