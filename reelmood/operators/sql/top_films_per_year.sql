SELECT year,
       (row_number() OVER (PARTITION BY year ORDER BY sentiment DESC, movie_id))::INT AS position,
       movie_id, title, review_count, sentiment
FROM film_totals
QUALIFY position <= 10
