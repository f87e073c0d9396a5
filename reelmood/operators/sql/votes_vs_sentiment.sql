SELECT year, film_rows, avg_vote, coalesce(fact_rows, 0) AS fact_rows, sentiment,
       sentiment / fact_rows AS mean_sentiment
FROM (
    SELECT year(release_date)::INT AS year, count(*) AS film_rows, avg(vote_average) AS avg_vote
    FROM dated_films
    GROUP BY ALL
) LEFT JOIN (
    SELECT year(date_id)::INT AS year, count(*) AS fact_rows,
           sum(review_sentiment_class)::BIGINT AS sentiment
    FROM film_facts
    GROUP BY ALL
) USING (year)
