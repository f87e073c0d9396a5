SELECT fetched_at::DATE AS fetch_date, movie_id, count(*) AS review_rows,
       count(*) FILTER (own_class = 1) AS positives, count(*) FILTER (own_class = -1) AS negatives,
       sum(own_class)::BIGINT AS sentiment
FROM scored_reviews
GROUP BY ALL
