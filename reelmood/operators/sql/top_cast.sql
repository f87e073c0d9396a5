SELECT (row_number() OVER (ORDER BY sentiment DESC, full_name NULLS LAST))::INT AS position, *
FROM name_scores
QUALIFY position <= 10
