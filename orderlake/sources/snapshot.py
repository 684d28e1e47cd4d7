"""Read-only access to a folder of source feeds and exported warehouse tables, one ``<table>.parquet`` each."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans.layouts import ORDER, PRODUCT
from orderlake.schemas import FEEDS, STORED_TABLES
from orderlake.session import configure
from orderlake.storage.control import read_bookmarks
from orderlake.storage.scratch import Scratch
from orderlake.storage.warehouse import Warehouse


class Snapshot:
    """Input dataset for the built-in queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self._folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = FEEDS[name] if name in FEEDS else STORED_TABLES[name].schema
        return self.spark.read.schema(schema).parquet(self.path(name))

    def orders(self, *fields: str) -> DataFrame:
        return ORDER.records(self.read("raw_orders"), *fields)

    def lines(self, *fields: str, outer: bool = False) -> DataFrame:
        """Return order line items with the requested item-level and order-level fields."""
        return ORDER.items(self.read("raw_orders"), *fields, outer=outer)

    def products(self, *fields: str) -> DataFrame:
        return PRODUCT.records(self.read("raw_products"), *fields)

    def bookmarks(self) -> dict[str, datetime]:
        return read_bookmarks(self.read("meta_watermarks"))

    def branch(self, *names: str) -> Warehouse:
        """Create a scratch warehouse with the named tables seeded from this snapshot. Other tables start empty."""
        return Warehouse(
            self.spark,
            Scratch(self.spark).path("warehouse"),
            {name: self.path(name) for name in names},
        )
