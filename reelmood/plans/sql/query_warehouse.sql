SELECT year(date_id)::INT AS year, review_sentiment_class, count(*) AS fact_rows,
       count(DISTINCT cast_id) AS cast_members, count(DISTINCT review_id) AS review_count
FROM cast_facts
GROUP BY ALL
