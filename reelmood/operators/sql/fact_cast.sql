SELECT date_id, cast_id, review_id, review_sentiment_class FROM cast_facts
