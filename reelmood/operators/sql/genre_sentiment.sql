SELECT genre_id, year, count(*) AS film_count, sum(review_count)::BIGINT AS review_count,
       sum(sentiment)::BIGINT AS sentiment, sum(positives) / sum(review_count) AS positive_share
FROM film_totals LEFT JOIN (
    SELECT DISTINCT id AS movie_id, unnest(regexp_extract_all(genre_ids, '-?\d+'))::BIGINT AS genre_id
    FROM dated_films
    WHERE regexp_full_match(genre_ids, '\s*\[\s*-?(0|[1-9]\d*)(\s*,\s*-?(0|[1-9]\d*))*\s*\]\s*')
) USING (movie_id)
GROUP BY genre_id, year
