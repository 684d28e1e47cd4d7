"""Staging tables that flatten raw payloads into typed rows. Unparseable numbers fail the job."""

from pyspark.sql import DataFrame

from orderlake.plans.layouts import CUSTOMER, ORDER, PRODUCT


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    return ORDER.records(raw_orders, *ORDER.fields)


def stg_order_items(raw_orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line item, with no limit on items per order."""
    return ORDER.items(raw_orders, "order_gid", *ORDER.item_fields)


def stg_products(raw_products: DataFrame) -> DataFrame:
    return PRODUCT.records(raw_products, *PRODUCT.fields)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Return one row per customer. ``orders_count`` is reported by the source and is not recomputed."""
    return CUSTOMER.records(raw_customers, *CUSTOMER.fields)
