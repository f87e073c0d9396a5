WITH stored AS (
    SELECT id, title, release_date
    FROM films
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, release_date DESC NULLS LAST, title DESC NULLS LAST
    ) = 1
),
sent AS (
    SELECT id, title, release_date
    FROM feed_films
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival DESC) = 1
)
SELECT id AS movie_id, title, release_date, 'kept' AS outcome FROM stored ANTI JOIN sent USING (id)
UNION ALL
SELECT sent.*, CASE
    WHEN stored.id IS NULL THEN 'inserted'
    WHEN sent.title IS DISTINCT FROM stored.title
      OR sent.release_date IS DISTINCT FROM stored.release_date THEN 'updated'
    ELSE 'unchanged'
END
FROM sent LEFT JOIN stored ON stored.id = sent.id
