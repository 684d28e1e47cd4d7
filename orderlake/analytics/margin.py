"""Margin at current costs, and costs estimated from selling prices.

Cost is linear in quantity, so lines are pre-aggregated per SKU before joining the cost table. This avoids join
skew: a best-selling SKU contributes one row rather than a large share of all lines.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import DecimalType

from orderlake.analytics.sales import total
from orderlake.functions.numbers import rounded_quotient
from orderlake.functions.times import year_month
from orderlake.operators.salted_join import salted_join
from orderlake.plans.star import line_revenue
from orderlake.schemas import MONEY, MONEY_TOTAL
from orderlake.storage.scratch import materialize

# Assumed cost-to-price ratio for a SKU when no better cost data is available.
DEFAULT_COST_RATIO = Decimal("0.55")


def sales_per_sku(lines: DataFrame, *extra_group_cols: Column | str) -> DataFrame:
    """Aggregate lines per SKU. Lines with null revenue have no margin, so they count only towards ``line_count``."""
    priced_quantity = when(col("unit_price").isNotNull(), col("quantity"))
    return lines.groupBy(*extra_group_cols, "sku").agg(
        count("*").alias("line_count"),
        count(priced_quantity).alias("revenue_lines"),
        count_if(priced_quantity != 0).alias("lines_with_units"),
        F.sum(priced_quantity).alias("units"),
        total(line_revenue()).alias("revenue"),
    )


def subtotal_margin(cost_col: str = "unit_cost") -> Column:
    """Return the margin of a ``sales_per_sku`` row, or null if cost or revenue is null."""
    return col("revenue") - col("units") * col(cost_col)


def overall_margin(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Return total margin and margin as a percentage of revenue, over the lines with a known cost."""
    has_margin = subtotal_margin().isNotNull()
    totals = (
        sales_per_sku(lines)
        .join(costs.select("sku", "unit_cost"), "sku", "left")
        .agg(
            coalesce(F.sum(when(has_margin, col("revenue_lines"))), lit(0)).alias(
                "costed_lines"
            ),
            coalesce(F.sum("line_count"), lit(0)).alias("line_count"),
            total(when(has_margin, col("revenue"))).alias("revenue"),
            total(subtotal_margin()).alias("margin"),
        )
    )
    uncosted_count = col("line_count") - col("costed_lines")
    return totals.select(
        "costed_lines", uncosted_count.alias("uncosted_lines"), "margin", _margin_pct()
    )


def product_margins(
    lines: DataFrame, dim_product: DataFrame, costs: DataFrame
) -> DataFrame:
    """Sum revenue, cost and margin over each product's costed lines. Missing and unknown products share a null key."""
    # A placeholder SKU may have been sold under a large share of the products, which would skew the join.
    subtotals = materialize(
        sales_per_sku(lines, "product_gid").select(
            "product_gid", "sku", "units", "revenue"
        )
    )
    with_costs = salted_join(
        subtotals,
        costs.select("sku", "unit_cost"),
        "sku",
        "inner",
        spread_by="product_gid",
    )
    per_product_gid = (
        with_costs.filter(subtotal_margin().isNotNull())
        .groupBy("product_gid")
        .agg(
            total("revenue").alias("revenue"), total(subtotal_margin()).alias("margin")
        )
    )
    per_product = (
        per_product_gid.join(dim_product, "product_gid", "left")
        .groupBy("product_key", "title")
        .agg(
            total("revenue").alias("revenue"),
            total(col("revenue") - col("margin")).alias("cost"),
            total("margin").alias("margin"),
        )
    )
    return per_product.select("*", _margin_pct())


def restated_margins(
    lines: DataFrame, costs: DataFrame, pending_costs: DataFrame
) -> DataFrame:
    """Return each month's margin before and after the pending costs are upserted into the current costs."""
    merged_costs = (
        costs.select("sku", col("unit_cost").alias("old_cost"))
        .join(
            pending_costs.select("sku", col("unit_cost").alias("pending_cost")),
            "sku",
            "full",
        )
        .withColumn("new_cost", coalesce("pending_cost", "old_cost"))
    )
    old = subtotal_margin("old_cost")
    new = subtotal_margin("new_cost")
    sales = sales_per_sku(lines, year_month("processed_at").alias("year_month"))
    return (
        sales.join(merged_costs, "sku", "left")
        .groupBy("year_month")
        .agg(
            total(old).alias("old_margin"),
            total(new).alias("new_margin"),
            total(coalesce(new, lit(0)) - coalesce(old, lit(0))).alias("margin_change"),
            F.sum(
                when(
                    col("old_cost") != col("new_cost"), col("lines_with_units")
                ).otherwise(0)
            ).alias("repriced_lines"),
            F.sum(
                when(old.isNull() & new.isNotNull(), col("revenue_lines")).otherwise(0)
            ).alias("newly_costed_lines"),
        )
    )


def estimate_unit_costs(
    lines: DataFrame, cost_ratio: Decimal = DEFAULT_COST_RATIO
) -> DataFrame:
    """Estimate each SKU's unit cost as ``cost_ratio`` times its mean selling price (not weighted by quantity)."""
    prices = (
        lines.dropna(subset="sku")
        .groupBy("sku")
        .agg(
            count("unit_price").alias("priced_lines"),
            F.sum("unit_price").alias("price_sum"),
        )
    )
    price_sum = col("price_sum")
    priced_lines = col("priced_lines")
    return prices.select(
        "sku",
        "priced_lines",
        rounded_quotient(price_sum, priced_lines, DecimalType(16, 6)).alias(
            "avg_price"
        ),
        rounded_quotient(price_sum * cost_ratio, priced_lines, MONEY).alias(
            "unit_cost"
        ),
    )


def _margin_pct() -> Column:
    return rounded_quotient(col("margin") * 100, col("revenue"), MONEY_TOTAL).alias(
        "margin_pct"
    )
