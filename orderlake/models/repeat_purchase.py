"""Repeat purchase prediction using logistic regression on each customer's order history."""

import math
from collections.abc import Mapping
from statistics import median

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    when,
)

from orderlake.models.history import with_days_from_cutoff
from orderlake.plans.star import order_day
from orderlake.storage.scratch import Scratch, materialize

FEATURE_COLUMNS = ("orders_before", "recent_orders", "recency_days", "tenure_days")


def predict_repeat_purchases(
    orders: DataFrame, horizon_days: int = 90, past_periods: int = 4
) -> DataFrame:
    """Return each customer's ``probability`` of ordering in the last ``horizon_days``, with the actual outcome.

    The model is trained on ``past_periods`` earlier cutoffs, whose labels were all known by the prediction cutoff.
    They are one horizon apart or, if the shop's history is short, evenly spaced over it with horizons truncated as
    needed. Features are mean-centred per cutoff, and a growth feature compares the shop's orders in each period with
    all earlier orders. That feature controls for both seasonality and truncated horizons. At prediction time it is
    set to a full horizon of typical days.
    """
    with Scratch(orders.sparkSession) as scratch:
        daily = orders.groupBy("customer_gid", order_day().alias("day")).agg(
            count("*").alias("orders")
        )
        history = with_days_from_cutoff(daily, horizon_days, scratch).dropna(
            subset="customer_gid"
        )
        orders_by_day = dict(
            history.filter(col("day_no") <= 0).groupBy("day_no").sum("orders").collect()
        )
        step_days = max(
            1,
            min(
                horizon_days, (1 - min(orders_by_day, default=0)) // (past_periods + 1)
            ),
        )
        cutoffs = [-period * step_days for period in range(past_periods + 1)]
        examples = scratch.materialize(_build_examples(history, cutoffs, horizon_days))

        feature_means = examples.groupBy("cutoff").agg(
            array(*(avg(log1p(name)) for name in FEATURE_COLUMNS))
        )
        features = lit(None)
        for cutoff, means in feature_means.collect():
            centred = [log1p(name) - mean for name, mean in zip(FEATURE_COLUMNS, means)]
            growth = lit(_log_growth(orders_by_day, cutoff, horizon_days))
            features = when(col("cutoff") == cutoff, array(*centred, growth)).otherwise(
                features
            )
        scored, probability = _fit_and_score(
            examples.withColumn(
                "features", array_to_vector(features.cast("array<double>"))
            )
        )
        columns = ("customer_gid", "orders_before", "recency_days", "reordered")
        return materialize(scored.select(*columns, probability.alias("probability")))


def _fit_and_score(examples: DataFrame) -> tuple[DataFrame, Column]:
    """Fit on past cutoffs and score the current one. With fewer than two classes, use the smoothed base rate."""
    training = examples.filter(col("cutoff") < 0).withColumn(
        "label", col("reordered").cast("double")
    )
    holdout = examples.filter(col("cutoff") == 0)
    positives, total = training.agg(count_if("reordered"), count("*")).first()
    if positives in (0, total):
        return holdout, lit((positives + 1) / (total + 2))
    regression = LogisticRegression(
        family="binomial", regParam=0.001, tol=1e-5, probabilityCol="chances"
    )
    return (
        regression.fit(training).transform(holdout),
        vector_to_array(col("chances"))[1],
    )


def _log_growth(
    orders_by_day: Mapping[int, int], cutoff: int, horizon_days: int
) -> float:
    prior_orders = sum(
        orders for day_no, orders in orders_by_day.items() if day_no <= cutoff
    )
    if cutoff < 0:
        new_orders = sum(
            orders
            for day_no, orders in orders_by_day.items()
            if cutoff < day_no <= cutoff + horizon_days
        )
    else:
        selling_days = horizon_days * len(orders_by_day) / (1 - min(orders_by_day))
        new_orders = selling_days * median(orders_by_day.values())
    return math.log((new_orders + 1) / prior_orders)


def _build_examples(
    history: DataFrame, cutoffs: list[int], horizon_days: int
) -> DataFrame:
    """Build features and a label per customer and cutoff. Cutoffs are day offsets from the prediction cutoff."""
    rows = history.withColumn("cutoff", explode(lit(cutoffs))).filter(
        (col("day_no") <= 0) | (col("cutoff") == 0)
    )
    age_days = col("cutoff") - col("day_no")
    return (
        rows.groupBy("customer_gid", "cutoff")
        .agg(
            F.sum(when(age_days >= 0, col("orders"))).alias("orders_before"),
            F.sum(
                when(age_days.between(0, horizon_days - 1), col("orders")).otherwise(0)
            ).alias("recent_orders"),
            F.min(when(age_days >= 0, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.max(age_days.between(-horizon_days, -1)).alias("reordered"),
        )
        .dropna(subset="orders_before")
    )
