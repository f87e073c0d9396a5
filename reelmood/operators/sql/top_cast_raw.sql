SELECT (row_number() OVER (ORDER BY sentiment DESC, full_name NULLS LAST))::INT AS position, *
FROM (
    SELECT full_name, sum(review_sentiment_class)::BIGINT AS sentiment
    FROM cast_facts JOIN dim_cast USING (cast_id) JOIN dim_reviews USING (review_id)
    GROUP BY full_name
)
QUALIFY position <= 10
