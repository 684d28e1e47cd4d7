"""Queries that train models on a snapshot's raw tables and evaluate them on its most recent days."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.models.demand import forecast_demand
from orderlake.models.recommendations import recommend_products
from orderlake.models.repeat_purchase import predict_repeat_purchases
from orderlake.models.segments import segment_customers
from orderlake.models.unit_cost import predict_unit_costs
from orderlake.plans.star import select_natural_keys
from orderlake.sources.snapshot import Snapshot


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer with orders to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        Snapshot(spark, folder).orders("customer_gid", "processed_at", "total_amount")
    )


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted probability of ordering in the last 90 days, with the actual outcome."""
    return predict_repeat_purchases(
        Snapshot(spark, folder).orders("customer_gid", "processed_at")
    )


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five previously unpurchased products per customer, holding out the last 90 days from training."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("customer_gid", "processed_at", "product_gid", outer=True)
    return recommend_products(
        lines,
        select_natural_keys(snapshot.read("raw_products"), "product"),
        held_out_days=90,
    )


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily units per product type for the last four weeks."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.lines("processed_at", "product_gid", "quantity", outer=True)
    return forecast_demand(lines, snapshot.products("product_gid", "product_type"))


def unit_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the unit cost of every sold SKU, including those missing from the ERP."""
    snapshot = Snapshot(spark, folder)
    products = snapshot.products("product_gid", "product_type", "vendor")
    lines = snapshot.lines("product_gid", "sku", "unit_price")
    return predict_unit_costs(lines, products, snapshot.read("raw_erp_costs"))
