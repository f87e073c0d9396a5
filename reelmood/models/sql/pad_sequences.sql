SELECT id AS review_id, list_resize(token_ids[-30:], 30, 0) AS padded_ids,
       least(len(token_ids), 30)::INT AS kept_tokens, len(token_ids) > 30 AS truncated
FROM scored_reviews
