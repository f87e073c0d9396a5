"""Data quality checks. Each returns its results as a DataFrame; `gates` raises on failures."""
