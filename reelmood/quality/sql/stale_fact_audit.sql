WITH new_films AS (
    SELECT id, id_imdb FROM dated_films
    UNION ALL
    SELECT id, id_imdb FROM feed_films WHERE release_date IS NOT NULL
),
new_reviews AS (SELECT id, movie_id FROM reviews UNION ALL SELECT id, movie_id FROM feed_reviews),
reviewed_films AS (SELECT * FROM new_films WHERE id IN (SELECT movie_id FROM new_reviews)),
wanted AS (
    SELECT 'films' AS kind, id::VARCHAR AS missing_id FROM reviewed_films
    UNION ALL
    SELECT 'reviews', id FROM new_reviews WHERE id IS NOT NULL
    UNION ALL
    SELECT 'cast', nconst
    FROM (FROM credits UNION ALL BY NAME FROM feed_credits)
    JOIN (FROM people UNION ALL BY NAME FROM feed_people) USING (nconst)
    JOIN reviewed_films ON tconst = id_imdb
    WHERE category IN ('actor', 'actress')
)
FROM wanted
EXCEPT SELECT 'films', film_id FROM unscored_film_facts
EXCEPT SELECT 'reviews', review_id FROM unscored_film_facts
EXCEPT SELECT 'cast', cast_id FROM unscored_cast_facts
