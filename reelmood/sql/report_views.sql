-- Totals as the report counts them, and true totals per film.
title_totals AS (
    SELECT title, sum(review_sentiment_class)::BIGINT AS sentiment
    FROM film_facts JOIN dim_films USING (film_id)
    GROUP BY title
),
title_scores AS (
    SELECT title, sentiment,
           coalesce(round_even(250 * (best + sentiment) / nullif(best, 0), 0) / 100, 0)
               AS normalized_sentiment
    FROM (SELECT *, max(sentiment) OVER () AS best FROM title_totals)
),
name_totals AS (
    SELECT full_name, sum(review_sentiment_class)::BIGINT AS sentiment
    FROM cast_facts JOIN dim_cast USING (cast_id)
    GROUP BY full_name
),
name_scores AS (
    SELECT full_name, sentiment,
           coalesce(round_even(250 * (best + sentiment) / nullif(best, 0), 0) / 100, 0)
               AS normalized_sentiment
    FROM (SELECT *, max(sentiment) OVER () AS best FROM name_totals)
),
distinct_films AS (
    SELECT id AS movie_id, min(title) AS title, year(min(release_date))::INT AS year
    FROM dated_films
    GROUP BY id
),
film_totals AS (
    SELECT movie_id, title, year,
           count(*) AS review_count,
           count(*) FILTER (greatest_class = 1) AS positives,
           count(*) FILTER (greatest_class = -1) AS negatives,
           sum(greatest_class)::BIGINT AS sentiment
    FROM (SELECT DISTINCT movie_id, id AS review_id FROM reviews)
    JOIN review_classes USING (review_id)
    JOIN distinct_films USING (movie_id)
    GROUP BY movie_id, title, year
),
roles AS (SELECT DISTINCT cast_id, film_id::BIGINT AS movie_id FROM dim_cast),
current_reviews AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS times_seen
    FROM scored_reviews
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, content DESC NULLS LAST, movie_id DESC NULLS LAST
    ) = 1
)
