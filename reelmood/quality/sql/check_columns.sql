WITH declared AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('dim_dates', ['date_id', 'year', 'month', 'day']),
        ('dim_films', ['film_id', 'date_id', 'title']),
        ('dim_cast', ['cast_id', 'film_id', 'full_name']),
        ('dim_reviews', ['review_id', 'film_id', 'text']),
        ('fact_film_review_sentiments', ['date_id', 'film_id', 'review_id', 'review_sentiment_class']),
        ('fact_cast_review_sentiments', ['date_id', 'cast_id', 'review_id', 'review_sentiment_class'])
    ) AS listed(table_name, names)
),
widths(column_name, width) AS (
    VALUES ('film_id', 32), ('cast_id', 32), ('review_id', 32), ('title', 256), ('full_name', 256),
           ('text', 40000)
),
all_rows AS (
    SELECT 'dim_dates' AS table_name, to_json(dim_dates) AS record FROM dim_dates
    UNION ALL SELECT 'dim_films', to_json(dim_films) FROM dim_films
    UNION ALL SELECT 'dim_cast', to_json(dim_cast) FROM dim_cast
    UNION ALL SELECT 'dim_reviews', to_json(dim_reviews) FROM dim_reviews
    UNION ALL SELECT 'fact_film_review_sentiments', to_json(f) FROM unscored_film_facts AS f
    UNION ALL SELECT 'fact_cast_review_sentiments', to_json(f) FROM unscored_cast_facts AS f
)
SELECT table_name, column_name, count(record) - count(record ->> column_name) AS null_rows,
       count(*) FILTER (strlen(record ->> column_name) > width) AS too_long_rows,
       max(strlen(record ->> column_name)) FILTER (width IS NOT NULL) AS max_bytes,
       too_long_rows = 0 AND (null_rows = 0 OR column_name = 'day') AS passed
FROM declared LEFT JOIN widths USING (column_name) LEFT JOIN all_rows USING (table_name)
GROUP BY table_name, column_name
