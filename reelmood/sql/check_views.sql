-- The findings of the acceptance checks.
count_checks AS (
    SELECT 'dates' AS check_name,
           (SELECT count(DISTINCT release_date) FROM films) AS source_count,
           (SELECT count(*) FROM dim_dates) AS target_count
    UNION ALL
    SELECT 'films', (SELECT count(id_imdb) FROM dated_films), (SELECT count(film_id) FROM dim_films)
    UNION ALL
    SELECT 'reviews', (SELECT count(id) FROM reviews), (SELECT count(review_id) FROM dim_reviews)
    UNION ALL
    SELECT 'cast', count(*), count(*) FROM dim_cast
    UNION ALL
    SELECT 'film_facts', count(*), count(*) FROM unscored_film_facts
    UNION ALL
    SELECT 'cast_facts',
           (SELECT count(*) FROM dim_cast JOIN dim_reviews USING (film_id)),
           (SELECT count(*) FROM unscored_cast_facts)
),
uncovered AS (
    SELECT 'films' AS kind, film_id AS missing_id
    FROM (SELECT film_id FROM dim_films JOIN dim_reviews USING (film_id))
    ANTI JOIN unscored_film_facts USING (film_id)
    UNION ALL
    SELECT 'reviews', review_id FROM dim_reviews ANTI JOIN unscored_film_facts USING (review_id)
    UNION ALL
    SELECT 'cast', cast_id
    FROM (SELECT cast_id FROM dim_cast JOIN dim_reviews USING (film_id))
    ANTI JOIN unscored_cast_facts USING (cast_id)
),
classes_seen AS (
    SELECT review_sentiment_class FROM film_facts
    UNION
    SELECT review_sentiment_class FROM cast_facts
),
class_checks AS (
    SELECT review_sentiment_class, seen IS NOT NULL AS observed, allowed IS NOT NULL AS expected,
           observed AND expected AS passed
    FROM (SELECT *, true AS seen FROM classes_seen)
    FULL JOIN (SELECT unnest([-1, 1]) AS review_sentiment_class, true AS allowed)
        USING (review_sentiment_class)
)
