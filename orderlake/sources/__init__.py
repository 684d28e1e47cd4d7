"""Readers for the shop's source feeds: API pages, webhook deliveries and ERP costs."""
