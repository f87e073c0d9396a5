SELECT ['cast_year', 'cast', 'year', 'total'][grouping(cast_id, year) + 1] AS level,
       cast_id, year, count(*) AS fact_rows, count(DISTINCT review_id) AS distinct_reviews,
       sum(review_sentiment_class)::BIGINT AS sentiment
FROM cast_facts JOIN dim_dates USING (date_id)
GROUP BY CUBE (cast_id, year)
HAVING count(*) > 0
