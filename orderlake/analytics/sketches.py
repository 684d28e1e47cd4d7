"""Single-pass approximate aggregations over the orders that shuffle fixed-size sketches instead of rows.

Each task sketches its own partition. A group's sketches are merged in two stages, so no task merges all of them.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake.analytics.sales import fill_missing_dates
from orderlake.functions.times import year_month
from orderlake.plans.star import order_day
from orderlake.schemas import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Minimum share of a month's lines for a heavy hitter. Tracking this many SKUs keeps the count error below 0.05%.
HEAVY_SHARE = 0.003
MAX_TRACKED_SKUS = 5000
# Maximum number of sketches per group after the first merge stage.
MERGE_SALT_BUCKETS = 1024


def active_customers(orders: DataFrame) -> DataFrame:
    """Return each calendar day's order count and estimated distinct customers (daily, trailing 30 days, to date)."""
    partial_aggs = _group_with_salt(orders, order_day().alias("date_key")).agg(
        count("*").alias("order_count"),
        hll_sketch_agg(_hash_or_null("customer_gid"), DISTINCT_LOG_REGISTERS).alias(
            "customers"
        ),
    )
    daily = partial_aggs.groupBy("date_key").agg(
        F.sum("order_count").alias("order_count"),
        hll_union_agg("customers").alias("customers"),
    )
    frame_starts = {
        "customers_1d": 0,
        "customers_30d": -29,
        "customers_to_date": Window.unboundedPreceding,
    }
    estimates = (
        hll_sketch_estimate(
            hll_union_agg("customers").over(
                Window.orderBy("date_key").rowsBetween(start, 0)
            )
        ).alias(name)
        for name, start in frame_starts.items()
    )
    return (
        fill_missing_dates(daily)
        .select("date_key", "order_count", *estimates)
        .fillna(0)
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the exact min and max and the approximate p50, p90 and p99 of order totals per month and currency."""
    cents = (col("total_amount") * 100).cast("bigint")
    partial_aggs = _group_with_salt(
        orders, year_month("processed_at").alias("year_month"), "currency"
    ).agg(
        count("*").alias("order_count"),
        F.min("total_amount").alias("min_total"),
        F.max("total_amount").alias("max_total"),
        kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    monthly = partial_aggs.groupBy("year_month", "currency").agg(
        F.sum("order_count").alias("order_count"),
        F.min("min_total").alias("min_total"),
        F.max("max_total").alias("max_total"),
        kll_sketch_get_quantile_bigint(
            merged_sketch, lit(list(QUANTILES.values()))
        ).alias("cents"),
    )
    amounts = {
        name: (col("cents")[i].cast("decimal(12,0)") / 100).cast(MONEY)
        for i, name in enumerate(QUANTILES)
    }
    return monthly.withColumns(amounts).drop("cents")


def heavy_skus(lines: DataFrame) -> DataFrame:
    """Return each month's most frequently ordered SKUs (heavy hitters) with their estimated line counts."""
    max_candidates = int(1 / HEAVY_SHARE) * 2
    partial_aggs = _group_with_salt(
        lines.filter(col("sku") != ""), year_month("processed_at").alias("year_month")
    ).agg(
        count("*").alias("lines"),
        expr(f"approx_top_k_accumulate(sku, {MAX_TRACKED_SKUS})").alias("sketch"),
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {MAX_TRACKED_SKUS}), {max_candidates})"
    )
    monthly = partial_aggs.groupBy("year_month").agg(
        F.sum("lines").alias("month_lines"), top_k.alias("top")
    )
    sku_counts = monthly.select("*", inline("top"))
    return sku_counts.filter(col("count") >= col("month_lines") * HEAVY_SHARE).select(
        "year_month",
        col("item").alias("sku"),
        "month_lines",
        col("count").alias("line_count"),
    )


def _group_with_salt(df: DataFrame, *group_cols: Column | str) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        *group_cols, "lane"
    )


def _hash_or_null(col_name: str) -> Column:
    """Hash non-null values. The HLL sketch would otherwise skip empty strings, which are valid ids."""
    return when(col(col_name).isNotNull(), xxhash64(col_name))
