"""Daily demand forecast per product type: shop-wide level x weekday factor x seasonal factor x product type share."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    greatest,
    lit,
    posexplode,
    when,
)

from orderlake.models.history import with_days_from_cutoff
from orderlake.plans.star import order_day
from orderlake.storage.scratch import Scratch, materialize

HORIZON_DAYS = 28
# Half-lives, in days, for exponential weighting over the full history. The level changes faster than the shares.
LEVEL_HALF_LIFE, SHARE_HALF_LIFE = 14, 45
# Exactly 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_DAYS = 364
# A week is treated as seasonal rather than noise if it is more than this many median absolute deviations from trend.
SEASON_FROM = 3


def forecast_demand(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Forecast the last 28 days from earlier history and return the result with actual units and a flat baseline.

    ``lines`` must include ``processed_at`` and a row with a null product for each order that has no lines.
    """
    per_product = lines.groupBy("product_gid", order_day().alias("day")).agg(
        F.sum("quantity").alias("units")
    )
    typed_products = products.where(col("product_type") != "")
    with Scratch(lines.sparkSession) as scratch:
        sales = with_days_from_cutoff(per_product, HORIZON_DAYS, scratch).join(
            typed_products, "product_gid"
        )
        daily = materialize(
            sales.groupBy("product_type", "day", "day_no").agg(
                F.sum("units").alias("units")
            )
        )
    history = daily.where(col("day_no") <= 0)

    shop_units = dict(
        sorted(
            history.groupBy("day_no").agg(greatest(F.sum("units"), lit(0))).collect()
        )
    )
    weighted_total = (
        sum(
            units * 2 ** (day_no / SHARE_HALF_LIFE)
            for day_no, units in shop_units.items()
        )
        or 1.0
    )
    weighted_units = (col("units") * F.pow(2, col("day_no") / SHARE_HALF_LIFE)).cast(
        "decimal(28,9)"
    )
    shares = history.groupBy(
        "product_type", date_sub("day", "day_no").alias("cutoff")
    ).agg(
        (_sum_recent_units(HORIZON_DAYS) / HORIZON_DAYS).alias("baseline_units"),
        (greatest(F.sum(weighted_units), lit(0)) / weighted_total).alias("share"),
    )
    horizon = shares.select(
        "*",
        posexplode(lit(forecast_shop_units(shop_units))).alias(
            "position", "shop_units"
        ),
    )
    forecast = horizon.withColumn("day", date_add("cutoff", col("position") + 1))
    return forecast.join(daily, ["product_type", "day"], "left").select(
        "product_type",
        col("day").alias("date_key"),
        coalesce("units", lit(0)).alias("actual_units"),
        "baseline_units",
        (col("share") * col("shop_units")).alias("forecast_units"),
    )


def forecast_shop_units(units_by_day_no: Mapping[int, int]) -> list[float]:
    """Forecast shop-wide units for each day after the cutoff.

    Medians make the forecast robust to outliers such as promotions and bulk imports.
    """
    past_days = np.arange(min(units_by_day_no, default=0), 1)
    units = np.array([units_by_day_no.get(day_no, 0) for day_no in past_days], float)
    ratio_to_median = units / _weekly_medians(units)
    ratios_by_weekday = (
        ratio_to_median[past_days % 7 == weekday] for weekday in range(7)
    )
    weekday_factors = np.array(
        [
            max(np.median(ratios), 0.01) if len(ratios) else 1.0
            for ratios in ratios_by_weekday
        ]
    )

    adjusted_units = units / weekday_factors[past_days % 7]
    yearly_factors = _yearly_seasonal_factors(adjusted_units)
    weights = 2 ** (past_days / LEVEL_HALF_LIFE)
    level = np.quantile(
        adjusted_units / yearly_factors[: len(past_days)],
        0.5,
        weights=weights,
        method="inverted_cdf",
    )
    return (
        level
        * weekday_factors[np.arange(1, HORIZON_DAYS + 1) % 7]
        * yearly_factors[len(past_days) :]
    ).tolist()


def _yearly_seasonal_factors(units: np.ndarray) -> np.ndarray:
    """Return the prior-year ratio to trend for each past and forecast day, or 1 where no seasonality is detected."""
    logs = np.log(_weekly_medians(units))
    daily_growth = (
        np.median(logs[YEAR_DAYS:] - logs[:-YEAR_DAYS]) / YEAR_DAYS
        if len(logs) > YEAR_DAYS
        else 0.0
    )
    residuals = logs - daily_growth * np.arange(len(logs))
    residuals -= np.median(residuals)
    log_factors = np.where(
        abs(residuals) > SEASON_FROM * np.median(abs(residuals)), residuals, 0
    )
    return np.exp(np.append(np.zeros(YEAR_DAYS), log_factors))[
        : len(units) + HORIZON_DAYS
    ]


def _weekly_medians(units: np.ndarray) -> np.ndarray:
    return np.maximum(
        pd.Series(units).rolling(7, center=True, min_periods=1).median().to_numpy(), 1
    )


def _sum_recent_units(days: int) -> Column:
    return coalesce(F.sum(when(col("day_no") > -days, col("units"))), lit(0))
