SELECT cast_id, (SELECT min(primaryname) FROM people WHERE nconst = cast_id) AS full_name,
       count(*) AS reviewed_films, sum(review_count)::BIGINT AS review_count,
       sum(sentiment)::BIGINT AS sentiment
FROM roles JOIN film_totals USING (movie_id)
GROUP BY cast_id
