SELECT sentiment, (row_number() OVER (PARTITION BY sentiment ORDER BY row_id))::INT AS position,
       row_id, text
FROM labelled_reviews
WHERE sentiment IN (0, 1)
QUALIFY position <= 3
