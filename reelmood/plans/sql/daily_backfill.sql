WITH runs AS (
    SELECT fetched_at::DATE + 1 AS run_date FROM films
    UNION
    SELECT fetched_at::DATE + 1 FROM reviews
),
seen_films AS (SELECT run_date, id AS movie_id FROM runs JOIN dated_films ON fetched_at < run_date),
seen_reviews AS (
    SELECT run_date, id, movie_id,
           CASE WHEN id IS NULL THEN 0 ELSE max(own_class) OVER (PARTITION BY run_date, id) END AS class
    FROM runs JOIN scored_reviews ON fetched_at < run_date
),
facts AS (FROM seen_films JOIN seen_reviews USING (run_date, movie_id)),
missing AS (SELECT run_date, id FROM seen_reviews EXCEPT SELECT run_date, id FROM facts)
SELECT run_date,
       (SELECT count(*) FROM seen_films WHERE run_date = runs.run_date) AS film_rows,
       (SELECT count(*) FROM seen_reviews WHERE run_date = runs.run_date) AS review_rows,
       (SELECT count(*) FROM facts WHERE run_date = runs.run_date) AS fact_rows,
       (SELECT coalesce(sum(class), 0)::BIGINT FROM facts WHERE run_date = runs.run_date) AS sentiment,
       (SELECT count(id) FROM missing WHERE run_date = runs.run_date) AS missing_reviews
FROM runs
