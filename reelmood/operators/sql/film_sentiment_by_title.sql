SELECT title, sentiment, normalized_sentiment FROM title_scores
