"""Column expressions for text, JSON, sentiment and deterministic random values."""
