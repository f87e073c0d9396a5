WITH totals AS (
    SELECT title, sum(review_sentiment_class)::BIGINT AS sentiment
    FROM film_facts JOIN dim_films USING (film_id) JOIN dim_reviews USING (review_id)
    GROUP BY title
)
SELECT ranking,
       (row_number() OVER (
           PARTITION BY ranking
           ORDER BY CASE ranking WHEN 'best' THEN -sentiment ELSE sentiment END, title NULLS LAST
       ))::INT AS position,
       title, sentiment
FROM (SELECT *, unnest(['best', 'worst']) AS ranking FROM totals)
QUALIFY position <= 10
