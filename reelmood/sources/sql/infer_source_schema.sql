WITH typed AS (
    SELECT source, name, CASE
        WHEN kind = 'NULL' THEN NULL
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
        WHEN regexp_full_match(text, '-?\d+') THEN 'integer'
        ELSE 'number'
    END AS found
    FROM json_fields
)
SELECT source, name AS field_name, CASE
           WHEN count(DISTINCT found) <= 1 THEN coalesce(min(found), 'null')
           WHEN bool_and(found IN ('integer', 'number')) THEN 'number'
           ELSE 'mixed'
       END AS inferred_type,
       count(*) AS present_rows, count(*) - count(found) AS null_rows
FROM typed
GROUP BY source, name
