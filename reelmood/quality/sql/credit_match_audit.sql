SELECT outcome, count(*) AS credit_rows, count(DISTINCT tconst) AS distinct_titles,
       count(DISTINCT nconst) AS distinct_people
FROM (
    SELECT tconst, nconst, CASE
        WHEN coalesce(category, '') NOT IN ('actor', 'actress') THEN 'not_acting'
        WHEN NOT EXISTS (FROM films WHERE id_imdb = tconst) THEN 'unknown_title'
        WHEN NOT EXISTS (FROM dated_films WHERE id_imdb = tconst) THEN 'undated_film'
        WHEN NOT EXISTS (FROM people WHERE people.nconst = credits.nconst) THEN 'unknown_person'
        ELSE 'matched'
    END AS outcome
    FROM credits
)
GROUP BY outcome
