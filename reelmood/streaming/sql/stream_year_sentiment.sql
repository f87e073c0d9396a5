SELECT year, count(*) AS review_count, count(*) FILTER (own_class = 1) AS positives,
       count(*) FILTER (own_class = -1) AS negatives, sum(own_class)::BIGINT AS sentiment
FROM current_reviews JOIN distinct_films USING (movie_id)
GROUP BY year
