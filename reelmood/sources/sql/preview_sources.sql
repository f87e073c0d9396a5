SELECT source, (row_number() OVER (PARTITION BY source ORDER BY file_name, line_no))::INT AS position,
       file_name, line_no, list_sort(names) AS field_names, line
FROM (
    SELECT source, file_name, line_no, line, list_distinct(json_keys(doc)) AS names
    FROM json_lines
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT body.source, file_name, body.line_no, body.line, string_split(header.line, chr(9))
    FROM feed_lines AS body JOIN feed_lines AS header USING (file_name)
    WHERE body.source IN ('credits', 'people') AND header.line_no = 1 AND body.line_no > 1
      AND body.line <> ''
      AND len(string_split(body.line, chr(9))) = len(string_split(header.line, chr(9)))
)
QUALIFY position <= 5
