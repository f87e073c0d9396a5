SELECT *, violations = 0 AS passed
FROM (
    SELECT 'count_' || check_name AS check_name, abs(source_count - target_count) AS violations
    FROM count_checks
    UNION ALL SELECT 'covered_films', count(*) FROM uncovered WHERE kind = 'films'
    UNION ALL SELECT 'covered_reviews', count(*) FROM uncovered WHERE kind = 'reviews'
    UNION ALL SELECT 'covered_cast', count(*) FROM uncovered WHERE kind = 'cast'
    UNION ALL SELECT 'class_domain', count(*) FROM class_checks WHERE NOT passed
)
