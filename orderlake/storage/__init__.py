"""Storage layer: the warehouse's Parquet tables, the JSON Lines archive and scratch space."""
