SELECT review_sentiment_class, observed, expected, passed FROM class_checks
