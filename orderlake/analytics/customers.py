"""Customer analytics: repeat orders, cohort retention and RFM scores."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    lead,
    least,
    lit,
    map_from_arrays,
    months_between,
    sequence,
    trunc,
    when,
)

from orderlake.analytics.sales import total
from orderlake.functions.times import year_month
from orderlake.operators.salted_join import salted_join
from orderlake.operators.split_window import SplitWindow
from orderlake.plans.star import line_margin, order_day
from orderlake.schemas import MONEY_TOTAL
from orderlake.session import parallelism
from orderlake.storage.scratch import materialize

SCORE_LEVELS = 5
# Sequence numbers are generated in blocks of this size to avoid skew when one customer has many orders.
_NUMBERS_PER_BLOCK = 1000


def orders_by_sequence(orders: DataFrame) -> DataFrame:
    """Count orders by per-customer sequence number (first, second, and so on). All guests count as one customer.

    The number of n-th orders equals the number of customers with at least n orders, so the orders need no sorting.
    The window runs over the distinct order counts, of which there are at most sqrt(2N) for N orders.
    """
    per_customer = orders.groupBy("customer_gid").agg(count("*").alias("last"))
    histogram = per_customer.groupBy("last").agg(
        count("*").alias("all"), count("customer_gid").alias("identified")
    )
    desc_window = Window.orderBy(desc("last"))
    seq_ranges = histogram.select(
        (lead("last", 1, 0).over(desc_window) + 1).alias("first"),
        "last",
        F.sum("all").over(desc_window).alias("order_count"),
        F.sum("identified").over(desc_window).alias("identified_order_count"),
    )
    blocks = seq_ranges.withColumn(
        "first", explode(sequence("first", "last", lit(_NUMBERS_PER_BLOCK)))
    )
    seq_numbers = sequence(
        "first", least("last", col("first") + _NUMBERS_PER_BLOCK - 1)
    )
    exploded = blocks.repartition(parallelism(orders.sparkSession), "first").withColumn(
        "seq", explode(seq_numbers)
    )
    return exploded.select(
        col("seq").alias("customer_order_seq"),
        when(col("seq") == 1, "new").otherwise("repeat").alias("segment"),
        "order_count",
        "identified_order_count",
    )


def monthly_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Group known customers into cohorts by first order month and return monthly revenue and retention."""
    monthly = orders.groupBy(
        "customer_gid", trunc("processed_at", "month").alias("month")
    ).agg(total("total_amount").alias("revenue"))
    matched = monthly.join(customers.select("customer_gid"), "customer_gid")
    with_cohort = matched.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("customer_gid"))
    )
    cohort_metrics = with_cohort.groupBy(
        year_month("first_month").alias("cohort_month"),
        months_between("month", "first_month").cast("int").alias("month_offset"),
    ).agg(count("*").alias("customers"), total("revenue").alias("revenue"))
    cohort_size = first("customers").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return cohort_metrics.withColumn("retention", col("customers") / cohort_size)


def customer_activity(orders: DataFrame) -> DataFrame:
    """Return ``recency_days`` (as of the overall latest order date), ``order_count`` and ``revenue`` per customer."""
    with_guests = materialize(
        orders.groupBy("customer_gid").agg(
            F.max(order_day()).alias("last_day"),
            count("*").alias("order_count"),
            total("total_amount").alias("revenue"),
        )
    )
    as_of_date = lit(with_guests.agg(F.max("last_day")).first()[0]).cast("date")
    return with_guests.dropna(subset="customer_gid").select(
        "customer_gid",
        datediff(as_of_date, "last_day").alias("recency_days"),
        "order_count",
        "revenue",
    )


def value_scores(orders: DataFrame, lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Return ``customer_activity`` with lifetime margin and recency, frequency and monetary (RFM) scores from 1 to 5.

    Scores are quintiles; ties take the lowest score. ``lines`` must be materialized and include ``customer_gid``.
    """
    activity = customer_activity(orders)
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "revenue_score": col("revenue"),
    }
    thresholds = _min_value_per_score(activity, metrics)
    scores = {
        name: array_max(
            array(
                lit(1),
                *(
                    when(metric >= threshold, score)
                    for metric_name, score, threshold in thresholds
                    if metric_name == name
                )
            )
        )
        for name, metric in metrics.items()
    }
    costed_lines = salted_join(
        lines, costs.select("sku", "unit_cost"), "sku", "inner", spread_by="order_gid"
    )
    margins = costed_lines.groupBy("customer_gid").agg(
        total(line_margin()).alias("margin")
    )
    return activity.join(margins, "customer_gid", "left").withColumns(scores)


def _min_value_per_score(customers: DataFrame, metrics: dict[str, Column]) -> list[Row]:
    """Collect (metric name, score, minimum value) per observed score. These thresholds avoid a join on tied values."""
    metric_map = map_from_arrays(
        lit(list(metrics)), array(*(m.cast(MONEY_TOTAL) for m in metrics.values()))
    )
    unpivoted = customers.select(explode(metric_map).alias("measure", "merit"))
    asc_window = SplitWindow(
        materialize(unpivoted.groupBy("measure", "merit").count()), ["merit"], "measure"
    )
    count_below = asc_window.running_sum(col("count")) - col("count")
    score = (
        call_function(
            "div", count_below * SCORE_LEVELS, customers.agg(count("*")).scalar()
        ).cast("int")
        + 1
    )
    scored = asc_window.select("measure", "merit", score.alias("score"))
    return scored.groupBy("measure", "score").agg(F.min("merit")).collect()
