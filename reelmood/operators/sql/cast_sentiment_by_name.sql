SELECT full_name, sentiment, normalized_sentiment FROM name_scores
