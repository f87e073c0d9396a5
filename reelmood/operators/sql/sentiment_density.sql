WITH spread AS (
    SELECT sentiment AS x, count(*) OVER () AS n, stddev_samp(sentiment) OVER () AS h,
           min(sentiment) OVER () AS low, max(sentiment) OVER () - min(sentiment) OVER () AS span
    FROM title_totals
),
points AS (
    SELECT *, low - span / 2 + 2 * span * (position - 1) / 999 AS g
    FROM (SELECT *, unnest(range(1, 1001)) AS position FROM spread WHERE span > 0)
),
curve AS (
    SELECT position, g, sum(exp(-pow((g - x) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS height
    FROM points
    GROUP BY position, g
)
SELECT position::INT AS position, g AS sentiment,
       CASE WHEN height < 1e-250 THEN 0 ELSE height END AS density
FROM curve
