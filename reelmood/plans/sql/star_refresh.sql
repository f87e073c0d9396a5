SELECT 'dim_dates' AS table_name, count(*) AS row_count, count(DISTINCT date_id) AS distinct_ids,
       0::BIGINT AS unscored_rows
FROM dim_dates
UNION ALL SELECT 'dim_films', count(*), count(DISTINCT film_id), 0 FROM dim_films
UNION ALL SELECT 'dim_reviews', count(*), count(DISTINCT review_id), 0 FROM dim_reviews
UNION ALL SELECT 'dim_cast', count(*), count(DISTINCT cast_id), 0 FROM dim_cast
UNION ALL
SELECT 'fact_film_review_sentiments', count(*), count(DISTINCT review_id), count(*)
FROM unscored_film_facts
UNION ALL
SELECT 'fact_cast_review_sentiments', count(*), count(DISTINCT cast_id), count(*)
FROM unscored_cast_facts
