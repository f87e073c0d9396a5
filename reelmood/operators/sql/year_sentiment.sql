SELECT year, sum(review_sentiment_class)::BIGINT AS sentiment
FROM film_facts JOIN dim_dates USING (date_id)
GROUP BY year
