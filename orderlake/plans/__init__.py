"""DataFrame transformations that build the staging tables and the star schema."""
