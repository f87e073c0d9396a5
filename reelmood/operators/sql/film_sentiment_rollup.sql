SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN year IS NOT NULL THEN 'year' ELSE 'total' END AS level,
       year, month, day, count(*) AS fact_rows,
       count(*) FILTER (review_sentiment_class = 1) AS positives,
       count(*) FILTER (review_sentiment_class = -1) AS negatives,
       sum(review_sentiment_class)::BIGINT AS sentiment
FROM film_facts JOIN dim_dates USING (date_id)
GROUP BY ROLLUP (year, month, day)
HAVING count(*) > 0
