SELECT table_name, review_sentiment_class, count(*) AS fact_rows,
       count(DISTINCT review_id) AS distinct_reviews
FROM (
    SELECT 'fact_film_review_sentiments' AS table_name, * FROM film_facts
    UNION ALL BY NAME
    SELECT 'fact_cast_review_sentiments' AS table_name, * FROM cast_facts
)
GROUP BY table_name, review_sentiment_class
