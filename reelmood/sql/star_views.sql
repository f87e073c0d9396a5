-- The star schema, before and after scoring.
dated_films AS (SELECT * FROM films WHERE release_date IS NOT NULL),
dim_dates AS (
    SELECT DISTINCT release_date AS date_id, year(release_date)::INT AS year,
           month(release_date)::INT AS month, day(release_date)::INT AS day
    FROM dated_films
),
dim_films AS (SELECT id::VARCHAR AS film_id, release_date AS date_id, title FROM dated_films),
dim_reviews AS (SELECT id AS review_id, movie_id::VARCHAR AS film_id, content AS text FROM reviews),
dim_cast AS (
    SELECT nconst AS cast_id, id::VARCHAR AS film_id, primaryname AS full_name
    FROM dated_films
    JOIN credits ON tconst = id_imdb AND category IN ('actor', 'actress')
    JOIN people USING (nconst)
),
unscored_film_facts AS (
    SELECT date_id, film_id, review_id, 0 AS review_sentiment_class
    FROM dim_films JOIN dim_reviews USING (film_id)
),
unscored_cast_facts AS (
    SELECT date_id, cast_id, review_id, review_sentiment_class
    FROM unscored_film_facts JOIN dim_cast USING (film_id)
),
review_classes AS (
    SELECT id AS review_id, max(own_class) AS greatest_class FROM scored_reviews GROUP BY id
),
film_facts AS (
    SELECT date_id, film_id, review_id, coalesce(greatest_class, 0) AS review_sentiment_class
    FROM unscored_film_facts LEFT JOIN review_classes USING (review_id)
),
cast_facts AS (
    SELECT date_id, cast_id, review_id, coalesce(greatest_class, 0) AS review_sentiment_class
    FROM unscored_cast_facts LEFT JOIN review_classes USING (review_id)
)
