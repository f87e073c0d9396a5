SELECT movie_id, count(*) AS fact_rows, count(*) FILTER (own_class <> short_class) AS flipped_rows,
       sum(own_class)::BIGINT AS sentiment_500, sum(short_class)::BIGINT AS sentiment_30
FROM scored_reviews JOIN dated_films ON movie_id = dated_films.id
GROUP BY movie_id
