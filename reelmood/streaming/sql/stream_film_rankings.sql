SELECT ranking,
       (row_number() OVER (
           PARTITION BY ranking
           ORDER BY CASE ranking WHEN 'best' THEN -sentiment ELSE sentiment END, movie_id
       ))::INT AS position,
       movie_id, review_count, sentiment
FROM (SELECT *, unnest(['best', 'worst']) AS ranking FROM film_totals)
QUALIFY position <= 10
