"""The star schema: four dimension tables and two fact tables.

Surrogate keys, sequence numbers and joins scan their inputs more than once to handle skew, so pass materialized
DataFrames.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    dayname,
    lit,
    month,
    struct,
    to_date,
    weekday,
    year,
)

from orderlake.functions.times import explode_date_range, year_month
from orderlake.operators.frames import with_column_evaluated_once
from orderlake.operators.salted_join import HotKeys, fits_broadcast, salted_join
from orderlake.operators.split_window import SplitWindow, build_shared_sample
from orderlake.schemas import MONEY, MONEY_TOTAL
from orderlake.session import run_concurrently
from orderlake.storage.scratch import materialize

# Days the date dimension extends before the first order and after today.
CALENDAR_DAYS_BEFORE, CALENDAR_DAYS_AHEAD = 7, 30
# Sort key for order sequence numbers and running totals.
SALE_SORT_KEY = ("processed_at", "order_gid")


def order_day() -> Column:
    return to_date("processed_at")


def line_revenue() -> Column:
    return col("quantity") * col("unit_price")


def line_cost() -> Column:
    return col("quantity") * col("unit_cost")


def line_margin() -> Column:
    return line_revenue() - line_cost()


def with_surrogate_key(df: DataFrame, entity: str) -> DataFrame:
    """Prepend ``<entity>_key``, a 1-based row number ordered lexicographically by ``<entity>_gid``."""
    window = SplitWindow(df, [f"{entity}_gid"])
    return window.select(window.row_number().alias(f"{entity}_key"), "*")


def select_natural_keys(raw_df: DataFrame, entity: str) -> DataFrame:
    """Select a raw table's IDs as ``<entity>_gid`` without parsing the payload."""
    return raw_df.select(col("gid").alias(f"{entity}_gid"))


def surrogate_keys(raw_df: DataFrame, entity: str) -> DataFrame:
    """Build a dimension's natural-to-surrogate key mapping from its raw table."""
    return with_surrogate_key(select_natural_keys(raw_df, entity), entity)


def dim_date(orders: DataFrame, today: date) -> DataFrame:
    """Return every date from a week before the first order (or today, if there are none) to a month after today."""
    start_date = date_sub(
        coalesce(F.min(order_day()), lit(today)), CALENDAR_DAYS_BEFORE
    )
    end_date = lit(today + timedelta(days=CALENDAR_DAYS_AHEAD))
    dates = orders.agg(start_date.alias("first")).select(
        explode_date_range(col("first"), end_date).alias("date_key")
    )
    return dates.withColumns(
        {
            "year": year("date_key"),
            "month": month("date_key"),
            "year_month": year_month("date_key"),
            "day_of_week": weekday("date_key") + 1,
            "day_name": dayname("date_key"),
        }
    )


def dim_product(products: DataFrame) -> DataFrame:
    return with_surrogate_key(
        products.select("product_gid", "title", "vendor", "product_type", "status"),
        "product",
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    attributes = customers.select(
        "customer_gid", "display_name", "orders_count", "created_at"
    )
    return with_surrogate_key(attributes, "customer")


def dim_inventory(costs: DataFrame) -> DataFrame:
    return costs.select("sku", "on_hand", "unit_cost")


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per order, with its per-customer sequence number and the shop-wide running revenue.

    Guests and unknown customers get a null ``customer_key``. All guests share one sequence, while each unknown
    customer has their own.
    """
    sample = build_shared_sample(orders.select("customer_gid", *SALE_SORT_KEY))
    customer_window, global_window = run_concurrently(
        orders.sparkSession,
        [
            lambda: SplitWindow(
                orders, SALE_SORT_KEY, partition_by="customer_gid", sample=sample
            ),
            lambda: SplitWindow(orders, SALE_SORT_KEY, sample=sample),
        ],
    )
    order_seq, running_revenue = run_concurrently(
        orders.sparkSession,
        [
            customer_window.row_number,
            lambda: global_window.running_sum(col("total_amount")),
        ],
    )
    joined_df = customer_window.joined(customers.select("customer_gid", "customer_key"))
    return global_window.ranged(
        joined_df.withColumn("customer_order_seq", order_seq)
    ).select(
        "order_gid",
        "order_name",
        "processed_at",
        order_day().alias("date_key"),
        "customer_key",
        "currency",
        "subtotal_amount",
        "total_amount",
        "customer_order_seq",
        running_revenue.cast(MONEY_TOTAL).alias("running_revenue"),
    )


def with_product_and_cost(
    line_items: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Enrich line items with product columns and the current ``unit_cost`` (exact SKU match), where available."""
    with_product_df = salted_join(
        line_items, products, "product_gid", spread_by="order_gid"
    )
    unit_costs = costs.select("sku", "unit_cost")
    return salted_join(
        with_product_df,
        unit_costs,
        "sku",
        spread_by="order_gid",
        hot_keys=HotKeys(line_items, "sku"),
    )


def fact_order_items(
    line_items: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return one row per line item. Cost and margin use current, not historical, cost and are null without it."""
    return _join_lookups_single_shuffle(
        line_items, products.select("product_gid", "product_key"), costs
    ).select(
        "line_item_gid",
        "order_gid",
        "product_key",
        "title",
        "sku",
        "quantity",
        "unit_price",
        line_revenue().cast(MONEY).alias("line_revenue"),
        "unit_cost",
        line_cost().cast(MONEY).alias("line_cost"),
        line_margin().cast(MONEY).alias("line_margin"),
    )


def _join_lookups_single_shuffle(
    line_items: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return the same result as ``with_product_and_cost``, shuffling the line items at most once.

    If neither lookup table can be broadcast, only the distinct (product, SKU) pairs go through both joins.
    """
    join_keys = ("product_gid", "sku")
    unit_costs = costs.select("sku", "unit_cost")
    if fits_broadcast(products) or fits_broadcast(unit_costs):
        return with_product_and_cost(line_items, products, costs)

    def with_composite_key(df: DataFrame) -> DataFrame:
        # A struct key makes the join null-safe. Sorting clusters rows with the same key, which greatly improves
        # shuffle compression, and Spark does not optimize away a sort below a generator.
        return with_column_evaluated_once(
            df.sortWithinPartitions(*join_keys), "_pair", struct(*join_keys)
        ).drop(*join_keys)

    key_pairs = materialize(line_items.select(*join_keys).distinct())
    with_product_df = salted_join(key_pairs, products, "product_gid", spread_by="sku")
    lookup_df = salted_join(
        with_product_df,
        unit_costs,
        "sku",
        spread_by="product_gid",
        hot_keys=HotKeys(key_pairs, "sku"),
    )
    joined_df = salted_join(
        with_composite_key(line_items),
        with_composite_key(lookup_df),
        "_pair",
        spread_by="order_gid",
    )
    return joined_df.select("*", "_pair.*").drop("_pair")
