"""Operators that turn a crawl into training data: filtering, deduplication, tokenization and packing."""
