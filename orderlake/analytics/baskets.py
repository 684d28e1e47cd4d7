"""Market basket analysis: product pairs, frequent itemsets and co-purchase centrality."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    lit,
    size,
    sort_array,
    try_divide,
)

from orderlake.operators.cooccurrence import Baskets
from orderlake.plans.layouts import ORDER
from orderlake.session import run_concurrently


def order_baskets(raw_orders: DataFrame) -> Baskets:
    """Return each order's distinct product ids, including unknown ids. Orders with none get an empty basket."""
    orders = ORDER.records(raw_orders, "order_gid", items=("product_gid",))
    product_ids = sort_array(array_distinct(array_compact("items.product_gid")))
    return Baskets(
        orders.select(col("order_gid").alias("basket"), product_ids.alias("items"))
    )


def product_pairs(baskets: Baskets, min_orders: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with lift and confidence both ways."""
    non_empty_count = baskets.count(min_size=1)
    pair_count = col("baskets")
    a_count = col("a_baskets")
    b_count = col("b_baskets")
    return baskets.with_item_counts(baskets.shared_pairs(min_orders)).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        pair_count.alias("pair_orders"),
        a_count.alias("a_orders"),
        b_count.alias("b_orders"),
        (pair_count / a_count).alias("confidence_ab"),
        (pair_count / b_count).alias("confidence_ba"),
        (
            pair_count.cast("double")
            * non_empty_count
            / (a_count.cast("double") * b_count)
        ).alias("lift"),
    )


def product_bundles(
    baskets: Baskets, min_orders: int = 5, inverse_min_support: int = 20_000
) -> DataFrame:
    """Return itemsets of any size with at least ``min_orders`` orders and support >= ``1 / inverse_min_support``."""
    order_count = baskets.count()
    return baskets.frequent_sets(
        max(min_orders, math.ceil(order_count / inverse_min_support))
    ).select(
        array_join("items", ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("baskets").alias("order_count"),
        try_divide("baskets", lit(order_count)).alias("support"),
    )


def product_centrality(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the degree and PageRank of each product with at least one edge in the co-purchase graph."""
    degrees, scores = run_concurrently(
        baskets.rows.sparkSession,
        [baskets.neighbour_counts, lambda: baskets.page_rank(iterations, damping)],
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "product_gid")
