SELECT (row_number() OVER (ORDER BY sentiment DESC, title NULLS LAST))::INT AS position, *
FROM title_scores
QUALIFY position <= 10
