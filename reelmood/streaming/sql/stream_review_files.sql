SELECT file_name, count(*) AS lines,
       count(*) - count(reason) - count(own_class) AS skipped,
       count(reason) AS rejected, count(own_class) AS accepted,
       count(own_class) - count(film_rows) AS unmatched,
       coalesce(sum(film_rows), 0)::BIGINT AS fact_rows,
       coalesce(sum(film_rows * own_class), 0)::BIGINT AS sentiment
FROM (SELECT file_name, line_no FROM feed_lines WHERE source = 'reviews')
LEFT JOIN checked_json USING (file_name, line_no)
LEFT JOIN scored_feed_reviews USING (file_name, line_no)
LEFT JOIN (SELECT id AS movie_id, count(*) AS film_rows FROM dated_films GROUP BY id) USING (movie_id)
GROUP BY file_name
