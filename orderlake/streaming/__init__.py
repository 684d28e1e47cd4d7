"""Structured Streaming jobs over webhook deliveries."""
