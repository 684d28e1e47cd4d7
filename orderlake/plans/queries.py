"""Standalone queries that build each staging and star schema table from the raw tables in a snapshot folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake import demo
from orderlake.plans import staging, star
from orderlake.quality.constraints import enforce_unique_keys
from orderlake.sources.snapshot import Snapshot
from orderlake.storage.scratch import materialize


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per order."""
    return staging.stg_orders(Snapshot(spark, folder).read("raw_orders"))


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per line item, raising an error on null or duplicate line item IDs."""
    return enforce_unique_keys(
        "stg_order_items",
        staging.stg_order_items(Snapshot(spark, folder).read("raw_orders")),
    )


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per product."""
    return staging.stg_products(Snapshot(spark, folder).read("raw_products"))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per customer."""
    return staging.stg_customers(Snapshot(spark, folder).read("raw_customers"))


def dim_date(spark: SparkSession, folder: str, today: date = demo.TODAY) -> DataFrame:
    """Build the date dimension, covering all orders and the month ahead."""
    return star.dim_date(Snapshot(spark, folder).orders("processed_at"), today)


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension with dense surrogate keys."""
    return star.dim_product(materialize(stg_products(spark, folder)))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension with dense surrogate keys."""
    return star.dim_customer(materialize(stg_customers(spark, folder)))


def dim_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Build the inventory dimension with the stock and unit cost of every synced SKU."""
    return star.dim_inventory(Snapshot(spark, folder).read("raw_erp_costs"))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the order fact table with dimension keys, per-customer sequence numbers and running revenue."""
    customer_keys = star.surrogate_keys(
        Snapshot(spark, folder).read("raw_customers"), "customer"
    )
    return star.fact_orders(materialize(stg_orders(spark, folder)), customer_keys)


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the line item fact table with product key, revenue, current cost and margin."""
    snapshot = Snapshot(spark, folder)
    product_keys = star.surrogate_keys(snapshot.read("raw_products"), "product")
    return star.fact_order_items(
        stg_order_items(spark, folder), product_keys, snapshot.read("raw_erp_costs")
    )
