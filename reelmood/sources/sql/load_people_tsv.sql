SELECT * FROM feed_people
