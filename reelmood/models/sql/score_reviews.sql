SELECT id AS review_id, score, 1 / (1 + exp(-score / 1000)) AS p_positive,
       1 / (1 + exp(score / 1000)) AS p_negative, own_class AS review_sentiment_class
FROM scored_reviews
