-- The feed's lines, parsed. DuckDB's JSON is laxer than the loads about NaN, trailing commas and
-- repeated names, which therefore have tests of their own.
json_lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) AND ltrim(line, E' \t\r') LIKE '{%' THEN line END::JSON AS doc
    FROM feed_lines
    WHERE source IN ('films', 'reviews') AND ltrim(line, ' ') <> ''
),
json_fields AS (
    SELECT source, file_name, line_no, field.key AS name, field.type AS kind,
           field.value ->> '$' AS text
    FROM json_lines, json_each(doc) AS field
),
unfit_lines AS (
    SELECT DISTINCT file_name, line_no, 'bad_value' AS fault
    FROM json_fields
    WHERE kind <> 'NULL' AND CASE
        WHEN source || '.' || name IN ('films.id', 'films.vote_count', 'reviews.movie_id')
            THEN kind NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS BIGINT) IS NULL
        WHEN source = 'films' AND name IN ('video', 'adult')
            THEN kind <> 'BOOLEAN'
        WHEN source = 'films' AND name IN ('vote_average', 'popularity')
            THEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR try_cast(text AS DECIMAL(10, 6)) IS NULL
        WHEN source = 'films' AND name = 'release_date'
            THEN text <> '' AND try_cast(text AS DATE)::VARCHAR IS DISTINCT FROM text
    END
),
checked_json AS MATERIALIZED (
    SELECT *, CASE WHEN doc IS NULL THEN 'bad_json' ELSE fault END AS reason
    FROM json_lines LEFT JOIN unfit_lines USING (file_name, line_no)
),
checked_tsv AS (
    SELECT *,
           [nullif(nullif(field, ''), '\N') FOR field IN string_split(line, chr(9))] AS fields,
           CASE WHEN len(string_split(line, chr(9))) <> 6 THEN 'field_count' END AS reason
    FROM feed_lines
    WHERE source IN ('credits', 'people') AND line_no <> 1 AND ltrim(line, ' ') <> ''
),
feed_films AS (
    SELECT try_cast(doc ->> 'id' AS BIGINT) AS id,
           try_cast(doc ->> 'video' AS BOOLEAN) AS video,
           try_cast(doc ->> 'vote_count' AS BIGINT) AS vote_count,
           try_cast(doc ->> 'vote_average' AS DECIMAL(10, 6)) AS vote_average,
           doc ->> 'title' AS title,
           try_cast(doc ->> 'release_date' AS TIMESTAMP) AS release_date,
           doc ->> 'original_language' AS original_language,
           doc ->> 'original_title' AS original_title,
           doc ->> 'genre_ids' AS genre_ids,
           doc ->> 'backdrop_path' AS backdrop_path,
           try_cast(doc ->> 'adult' AS BOOLEAN) AS adult,
           doc ->> 'overview' AS overview,
           doc ->> 'poster_path' AS poster_path,
           try_cast(doc ->> 'popularity' AS DECIMAL(10, 6)) AS popularity,
           doc ->> 'id_imdb' AS id_imdb,
           (landed_at, file_name, line_no) AS arrival
    FROM checked_json
    WHERE source = 'films' AND reason IS NULL
),
feed_reviews AS (
    SELECT doc ->> 'author' AS author, doc ->> 'content' AS content, doc ->> 'id' AS id,
           doc ->> 'url' AS url, try_cast(doc ->> 'movie_id' AS BIGINT) AS movie_id,
           landed_at, file_name, line_no
    FROM checked_json
    WHERE source = 'reviews' AND reason IS NULL
),
feed_credits AS (
    SELECT fields[1] AS tconst, fields[2] AS ordering, fields[3] AS nconst,
           fields[4] AS category, fields[5] AS job, fields[6] AS characters
    FROM checked_tsv
    WHERE source = 'credits' AND reason IS NULL
),
feed_people AS (
    SELECT fields[1] AS nconst, fields[2] AS primaryname, fields[3] AS birthyear,
           fields[4] AS deathyear, fields[5] AS primaryprofession, fields[6] AS knownfortitles
    FROM checked_tsv
    WHERE source = 'people' AND reason IS NULL
),
feed_review_scores AS (
    SELECT file_name, line_no, sum(weight) AS score
    FROM (
        SELECT file_name, line_no,
               unnest(regexp_extract_all(lower(content),
                                         '[^ !"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]+')[-500:]) AS word
        FROM feed_reviews
    ) JOIN model_words USING (word)
    GROUP BY file_name, line_no
),
scored_feed_reviews AS (
    SELECT *, CASE WHEN score < 0 THEN -1 ELSE 1 END AS own_class
    FROM feed_reviews LEFT JOIN feed_review_scores USING (file_name, line_no)
)
