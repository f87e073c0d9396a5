SELECT id AS review_id, tokens, len(tokens)::INT AS token_count FROM review_tokens
