SELECT * FROM feed_credits
