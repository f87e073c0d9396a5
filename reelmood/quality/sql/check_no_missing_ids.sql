WITH reviewed_cast AS (SELECT DISTINCT cast_id FROM dim_cast SEMI JOIN dim_reviews USING (film_id)),
review_ids AS (SELECT DISTINCT review_id FROM dim_reviews)
SELECT *, missing_ids = 0 AS passed
FROM (
    SELECT 'reviews_in_film_fact' AS check_name, (SELECT count(*) FROM review_ids) AS expected_ids,
           count(*) AS missing_ids
    FROM (FROM review_ids EXCEPT SELECT review_id FROM unscored_film_facts)
    UNION ALL
    SELECT 'cast_in_cast_fact', (SELECT count(*) FROM reviewed_cast), count(*)
    FROM (FROM reviewed_cast EXCEPT SELECT cast_id FROM unscored_cast_facts)
)
