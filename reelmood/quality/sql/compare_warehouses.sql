WITH latest_films AS (
    FROM (FROM films QUALIFY id IS NULL OR fetched_at = max(fetched_at) OVER (PARTITION BY id))
    SELECT release_date AS date_id, id::VARCHAR AS film_id, id_imdb
    WHERE release_date IS NOT NULL
),
latest_reviews AS (
    SELECT id AS review_id, movie_id::VARCHAR AS film_id
    FROM reviews
    QUALIFY id IS NULL OR fetched_at = max(fetched_at) OVER (PARTITION BY id)
),
latest_cast AS (
    SELECT nconst AS cast_id, film_id
    FROM latest_films
    JOIN credits ON tconst = id_imdb AND category IN ('actor', 'actress')
    JOIN people USING (nconst)
),
source_keys(table_name, date_id, film_id, cast_id, review_id) AS (
    SELECT 'dim_dates', date_id, NULL, NULL, NULL FROM dim_dates
    UNION ALL SELECT 'dim_films', NULL, film_id, NULL, NULL FROM dim_films
    UNION ALL SELECT 'dim_cast', NULL, NULL, cast_id, NULL FROM dim_cast
    UNION ALL SELECT 'dim_reviews', NULL, NULL, NULL, review_id FROM dim_reviews
    UNION ALL
    SELECT 'fact_film_review_sentiments', date_id, film_id, NULL, review_id FROM unscored_film_facts
    UNION ALL
    SELECT 'fact_cast_review_sentiments', date_id, NULL, cast_id, review_id FROM unscored_cast_facts
),
target_keys(table_name, date_id, film_id, cast_id, review_id) AS (
    SELECT 'dim_dates', date_id, NULL, NULL, NULL FROM latest_films
    UNION ALL SELECT 'dim_films', NULL, film_id, NULL, NULL FROM latest_films
    UNION ALL SELECT 'dim_cast', NULL, NULL, cast_id, NULL FROM latest_cast
    UNION ALL SELECT 'dim_reviews', NULL, NULL, NULL, review_id FROM latest_reviews
    UNION ALL
    SELECT 'fact_film_review_sentiments', date_id, film_id, NULL, review_id
    FROM latest_films JOIN latest_reviews USING (film_id)
    UNION ALL
    SELECT 'fact_cast_review_sentiments', date_id, NULL, cast_id, review_id
    FROM latest_films JOIN latest_reviews USING (film_id) JOIN latest_cast USING (film_id)
)
SELECT table_name, date_id, film_id, cast_id, review_id, count(*) AS source_rows
FROM (SELECT *, false AS in_target FROM source_keys UNION ALL SELECT *, true FROM target_keys)
GROUP BY ALL
HAVING NOT bool_or(in_target)
