SELECT word, token_id, frequency FROM ranked_words WHERE token_id < 10000
UNION ALL
SELECT '<oov>', 1, coalesce(sum(frequency), 0)::BIGINT FROM ranked_words WHERE token_id >= 10000
