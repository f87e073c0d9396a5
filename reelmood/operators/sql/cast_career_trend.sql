SELECT *, (sum(sentiment) OVER career)::BIGINT AS running_sentiment,
       sentiment - lag(sentiment) OVER career AS sentiment_change
FROM (
    SELECT cast_id, year, sum(review_count)::BIGINT AS review_count,
           sum(sentiment)::BIGINT AS sentiment
    FROM roles JOIN film_totals USING (movie_id)
    GROUP BY cast_id, year
)
WINDOW career AS (PARTITION BY cast_id ORDER BY year)
