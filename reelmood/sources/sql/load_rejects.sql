SELECT source, file_name, line_no, line, reason
FROM (FROM checked_json UNION ALL BY NAME FROM checked_tsv)
WHERE reason IS NOT NULL
