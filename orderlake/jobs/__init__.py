"""Batch jobs that write to the warehouse: load, rebuild, cost sync and maintenance."""
