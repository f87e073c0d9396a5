SELECT check_name, source_count, target_count, source_count = target_count AS passed
FROM count_checks
