SELECT 1 AS position, * FROM title_scores ORDER BY sentiment DESC, title NULLS LAST LIMIT 1
