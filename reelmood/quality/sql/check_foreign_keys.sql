WITH parents(column_name, parent_table) AS (
    VALUES ('date_id', 'dim_dates'), ('film_id', 'dim_films'), ('cast_id', 'dim_cast'),
           ('review_id', 'dim_reviews')
),
declared AS (
    SELECT table_name, unnest(keys) AS column_name
    FROM (VALUES
        ('dim_films', ['date_id']), ('dim_cast', ['film_id']), ('dim_reviews', ['film_id']),
        ('fact_film_review_sentiments', ['date_id', 'film_id', 'review_id']),
        ('fact_cast_review_sentiments', ['date_id', 'cast_id', 'review_id'])
    ) AS listed(table_name, keys)
),
cells AS (
    UNPIVOT (
        SELECT table_name, date_id::VARCHAR AS date_id, film_id, cast_id, review_id
        FROM (
            SELECT 'dim_dates' AS table_name, * FROM dim_dates
            UNION ALL BY NAME SELECT 'dim_films' AS table_name, * FROM dim_films
            UNION ALL BY NAME SELECT 'dim_cast' AS table_name, * FROM dim_cast
            UNION ALL BY NAME SELECT 'dim_reviews' AS table_name, * FROM dim_reviews
            UNION ALL BY NAME
            SELECT 'fact_film_review_sentiments' AS table_name, * FROM unscored_film_facts
            UNION ALL BY NAME
            SELECT 'fact_cast_review_sentiments' AS table_name, * FROM unscored_cast_facts
        )
    ) ON date_id, film_id, cast_id, review_id INTO NAME column_name VALUE cell
),
offered AS (SELECT DISTINCT table_name AS parent_table, column_name, cell, true AS found FROM cells)
SELECT table_name, column_name, parent_table, count(cell) AS checked_rows,
       count(cell) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT cell) FILTER (found IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM declared
JOIN parents USING (column_name)
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN offered USING (parent_table, column_name, cell)
GROUP BY table_name, column_name, parent_table
