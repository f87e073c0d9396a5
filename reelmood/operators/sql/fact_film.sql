SELECT date_id, film_id, review_id, review_sentiment_class FROM film_facts
