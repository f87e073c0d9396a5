SELECT id AS review_id, token_ids, unknown_tokens FROM scored_reviews
