"""Revenue over time and by product.

``orders`` may be ``stg_orders`` or ``fact_orders``; ``lines`` are staged order lines. Data is aggregated before
it is joined or sorted. The time series windows run over one row per calendar day, regardless of order volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc_nulls_last,
    grouping_id,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from orderlake.functions.numbers import rounded_quotient
from orderlake.functions.times import explode_date_range, year_month
from orderlake.operators.split_window import SplitWindow
from orderlake.plans.star import (
    line_margin,
    line_revenue,
    order_day,
    with_product_and_cost,
)
from orderlake.schemas import MONEY, MONEY_TOTAL
from orderlake.storage.scratch import materialize

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_LIMITS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
# Whole weeks, so that a day is compared with the same weekday.
DAYS_IN_52_WEEKS = 364


def total(amount: Column | str) -> Column:
    """Return the exact decimal sum of a monetary column."""
    return F.sum(amount).cast(MONEY_TOTAL)


def fill_missing_dates(daily: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest ``date_key``. Other columns are null in added rows."""
    day_before_next = date_sub(lead("date_key").over(Window.orderBy("date_key")), 1)
    days = daily.withColumn("_until", coalesce(day_before_next, "date_key"))
    days = days.withColumn("_day", explode_date_range(col("date_key"), col("_until")))
    is_original_row = col("_day") == col("date_key")
    value_cols = (
        when(is_original_row, col(name)).alias(name)
        for name in daily.columns
        if name != "date_key"
    )
    return days.select(col("_day").alias("date_key"), *value_cols)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy(year_month("processed_at").alias("year_month")).agg(
        total("total_amount").alias("revenue")
    )


def headline_figures(orders: DataFrame) -> DataFrame:
    """Return revenue, order count and average order value as a single row."""
    totals = orders.agg(
        total("total_amount").alias("revenue"), count("*").alias("order_count")
    )
    return totals.withColumn(
        "aov", rounded_quotient(col("revenue"), col("order_count"), MONEY)
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    return orders.groupBy(order_day().alias("date_key")).agg(
        count("*").alias("order_count"), total("total_amount").alias("revenue")
    )


def cumulative_revenue(orders: DataFrame) -> DataFrame:
    """Return the order fact's running revenue at the end of each day that has orders."""
    running_total = F.sum("revenue").over(Window.orderBy("date_key")).cast(MONEY_TOTAL)
    return daily_revenue(orders).select(
        "date_key", running_total.alias("running_revenue")
    )


def revenue_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with 7- and 28-day rolling totals and the revenue 52 weeks earlier."""
    window = Window.orderBy("date_key")
    rolling = {
        f"revenue_{days}d": F.sum("revenue")
        .over(window.rowsBetween(1 - days, 0))
        .cast(MONEY_TOTAL)
        for days in (7, 28)
    }
    series = fill_missing_dates(daily_revenue(orders)).fillna(0)
    return series.withColumns(
        {**rolling, "revenue_year_ago": lag("revenue", DAYS_IN_52_WEEKS).over(window)}
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_gid").agg(total(line_revenue()).alias("revenue"))


def best_selling_titles(
    lines: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top current product titles by line revenue. Missing and unknown products share a null title."""
    with_titles = product_revenue(lines).join(
        products.select("product_gid", "title"), "product_gid", "left"
    )
    sort_cols = [desc_nulls_last("revenue"), asc_nulls_last("title")]
    top_titles = (
        with_titles.groupBy("title")
        .agg(total("revenue").alias("revenue"))
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    return top_titles.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("rank_no"),
        "title",
        "revenue",
    )


def abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank known products with positive revenue and assign ABC classes by the revenue share of those ranked higher."""
    matched = product_revenue(lines).join(products.select("product_gid"), "product_gid")
    product_sales = materialize(matched.filter(col("revenue") > 0))
    rank_window = SplitWindow(product_sales, [-col("revenue"), "product_gid"])
    ranked = rank_window.select(
        "*",
        rank_window.row_number().alias("rank_no"),
        rank_window.running_sum(col("revenue")).alias("through"),
    )
    grand_total = product_sales.agg(total("revenue")).scalar()
    preceding_total = col("through") - col("revenue")
    class_exprs = [
        when(preceding_total < grand_total * threshold, name)
        for name, threshold in ABC_LIMITS.items()
    ]
    return ranked.withColumns(
        {
            "cumulative_share": col("through").cast("double")
            / grand_total.cast("double"),
            "abc_class": coalesce(*class_exprs, lit("C")),
        }
    ).drop("through")


def build_sales_cube(
    lines: DataFrame, products: DataFrame, costs: DataFrame
) -> DataFrame:
    """Cube line sales by month, vendor and product type. ``lines`` must be materialized and include ``processed_at``.

    A distinct count of orders would shuffle every line eight times. Instead, flag each order's first line per
    vendor, per type, per (vendor, type) and overall. The flags are additive, so the cube runs on subtotals.
    """
    enriched = with_product_and_cost(
        lines, products.select("product_gid", "vendor", "product_type"), costs
    )
    vendor_window = Window.partitionBy("order_gid").orderBy("vendor", "product_type")
    type_window = Window.partitionBy("order_gid").orderBy("product_type")
    # Indexed by the two low bits of the rollup level. An order belongs to one month, so month needs no flag.
    flags = [
        _is_run_start(vendor_window, "vendor", "product_type"),
        _is_run_start(vendor_window, "vendor"),
        _is_run_start(type_window, "product_type"),
        _is_run_start(vendor_window, "order_gid"),
    ]
    flagged = enriched.withColumns(
        {f"first_{level}": flag for level, flag in enumerate(flags)}
    )
    subtotals = flagged.groupBy(
        year_month("processed_at").alias("year_month"), "vendor", "product_type"
    ).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        total(line_revenue()).alias("revenue"),
        total(line_margin()).alias("margin"),
        *(
            count_if(f"first_{level}").alias(f"orders_{level}")
            for level in range(len(flags))
        ),
    )
    rollup_level = grouping_id().cast("int")
    order_count = array(*(F.sum(f"orders_{level}") for level in range(len(flags))))[
        rollup_level % len(flags)
    ]
    cube = subtotals.cube("year_month", "vendor", "product_type").agg(
        F.sum("line_count").alias("line_count"),
        order_count.alias("order_count"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
        total("margin").alias("margin"),
        rollup_level.alias("rollup_level"),
    )
    return cube.select("rollup_level", *cube.columns[:-1])


def _is_run_start(window: WindowSpec, *key_cols: str) -> Column:
    key = struct(*key_cols)
    return ~lag(key).over(window).eqNullSafe(key)
