WITH RECURSIVE keyed AS (
    SELECT DISTINCT id, nullif(id_imdb, '') AS title_key FROM films WHERE id IS NOT NULL
),
reachable(movie_id, other) AS (
    SELECT id, id FROM keyed
    UNION
    SELECT movie_id, linked.id
    FROM reachable
    JOIN keyed ON keyed.id = other
    JOIN keyed AS linked ON linked.title_key = keyed.title_key
)
SELECT movie_id, min(other) AS group_id, count(DISTINCT other) AS group_films,
       count(DISTINCT title_key) AS group_title_keys
FROM reachable JOIN keyed ON id = other
GROUP BY movie_id
