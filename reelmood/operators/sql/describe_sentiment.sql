SELECT count(*) AS titles, avg(sentiment) AS mean, stddev_samp(sentiment) AS stddev,
       min(sentiment) AS minimum, quantile_cont(sentiment, 0.25) AS q1,
       quantile_cont(sentiment, 0.5) AS median, quantile_cont(sentiment, 0.75) AS q3,
       max(sentiment) AS maximum
FROM title_totals
