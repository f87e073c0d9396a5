WITH key_rows AS (
    SELECT 'dim_dates' AS table_name, count(*) AS n FROM dim_dates GROUP BY date_id
    UNION ALL
    SELECT 'dim_films', count(*) FROM dim_films GROUP BY film_id
    UNION ALL
    SELECT 'dim_cast', count(*) FROM dim_cast GROUP BY cast_id
    UNION ALL
    SELECT 'dim_reviews', count(*) FROM dim_reviews GROUP BY review_id
    UNION ALL
    SELECT 'fact_film_review_sentiments', count(*)
    FROM unscored_film_facts GROUP BY date_id, film_id, review_id
    UNION ALL
    SELECT 'fact_cast_review_sentiments', count(*)
    FROM unscored_cast_facts GROUP BY date_id, cast_id, review_id
    UNION ALL
    SELECT unnest(['dim_dates', 'dim_films', 'dim_cast', 'dim_reviews',
                   'fact_film_review_sentiments', 'fact_cast_review_sentiments']), NULL
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(*) FILTER (n > 1) AS repeated_keys,
       row_count - count(n) AS surplus_rows, repeated_keys = 0 AS passed
FROM key_rows
GROUP BY table_name
