"""Data quality gates, key constraints and diagnostic reports for source feeds."""
