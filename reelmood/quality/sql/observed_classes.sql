SELECT review_sentiment_class FROM classes_seen
