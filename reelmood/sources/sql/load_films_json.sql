SELECT * EXCLUDE (arrival) FROM feed_films
