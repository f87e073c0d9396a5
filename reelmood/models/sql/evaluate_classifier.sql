WITH scores AS (
    SELECT row_id, sum(weight) / 1000 AS log_odds
    FROM corpus_words JOIN model_words USING (word)
    WHERE place >= token_count - 500
    GROUP BY row_id
),
checked AS (
    SELECT unnest([['positive', 'negative'][sentiment + 1], 'all']) AS scope, sentiment,
           coalesce(log_odds, 0) AS s
    FROM labelled_reviews LEFT JOIN scores USING (row_id)
    WHERE sentiment IN (0, 1)
)
SELECT scope, count(s) AS examples, count(*) FILTER ((s < 0) = (sentiment = 1)) AS correct,
       correct / nullif(examples, 0) AS accuracy,
       avg(ln(1 + exp(CASE sentiment WHEN 0 THEN -s ELSE s END))) AS cross_entropy
FROM (SELECT unnest(['positive', 'negative', 'all']) AS scope) LEFT JOIN checked USING (scope)
GROUP BY scope
