SELECT table_name, year(date_id)::INT AS year, count(*) AS fact_rows,
       count(*) FILTER (review_sentiment_class = 0) AS unscored_rows,
       sum(review_sentiment_class)::BIGINT AS sentiment
FROM (
    SELECT 'fact_film_review_sentiments' AS table_name, * FROM film_facts
    UNION ALL BY NAME
    SELECT 'fact_cast_review_sentiments' AS table_name, * FROM cast_facts
)
GROUP BY ALL
