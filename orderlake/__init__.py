"""A Spark retail warehouse that loads API pages, signed order events and ERP costs into a validated star schema."""

__version__ = "0.1.0"
