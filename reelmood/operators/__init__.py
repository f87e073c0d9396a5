"""DataFrame transformations that build and query the star schema."""
