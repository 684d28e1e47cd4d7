"""Source data ingestion: validation, deduplication and webhook normalization."""
